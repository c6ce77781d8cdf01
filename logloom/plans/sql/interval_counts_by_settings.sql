-- The interval report under every usable setting.
WITH words AS (
    SELECT DISTINCT * FROM (
        SELECT setting_id, interval_s AS width, match_pattern, unnest(levels) AS level
        FROM report_settings
    )
    WHERE level <> ''
),
clocked AS (
    SELECT *, line[1:2]::BIGINT * 3600 + line[4:5]::BIGINT * 60 + line[7:8]::BIGINT AS seconds,
        seconds // 3 AS bucket
    FROM log_lines
    WHERE regexp_matches(line, '^[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}')
),
tokens AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM clocked)
    WHERE level <> ''
),
hits AS (
    SELECT setting_id, width, seconds // width AS bucket, level
    FROM tokens JOIN words USING (level)
    WHERE width >= 1
)
SELECT setting_id, bucket,
    concat_ws(':', bucket * width // 3600, bucket * width // 60 % 60, bucket * width % 60)
        AS interval_start,
    level, count(*) AS n
FROM hits
GROUP BY setting_id, width, bucket, level
