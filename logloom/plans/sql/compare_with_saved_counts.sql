-- Each interval's error share now and in earlier runs.
WITH clocked AS (
    SELECT *, line[1:2]::BIGINT * 3600 + line[4:5]::BIGINT * 60 + line[7:8]::BIGINT AS seconds,
        seconds // 3 AS bucket
    FROM log_lines
    WHERE regexp_matches(line, '^[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}')
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM clocked)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
),
fresh AS (
    SELECT bucket, level, count(*) AS added FROM hits GROUP BY ALL
),
history AS (
    SELECT split_part(line, ' ', 1)::BIGINT AS bucket,
        split_part(split_part(line, ' ', 2), ',', 1) AS level,
        sum(trim(split_part(line, ',', 2))::BIGINT) AS saved
    FROM (SELECT DISTINCT run_id, line FROM saved_counts WHERE kind = 'all')
    WHERE regexp_full_match(line, '[0-9]{1,9} (ERROR|WARN|INFO|DEBUG),[0-9]{1,10} *')
    GROUP BY ALL
)
SELECT bucket, coalesce(sum(added), 0)::BIGINT AS n_now,
    coalesce(sum(added) FILTER (level = 'ERROR'), 0)::BIGINT AS errors_now,
    errors_now / nullif(n_now, 0) AS share_now, coalesce(sum(saved), 0)::BIGINT AS n_saved,
    coalesce(sum(saved) FILTER (level = 'ERROR'), 0)::BIGINT AS errors_saved,
    errors_saved / nullif(n_saved, 0) AS share_saved
FROM fresh FULL JOIN history USING (bucket, level)
GROUP BY bucket
