-- Matches of every usable setting's pattern, for patterns that mean the same in Java and DuckDB.
WITH words AS (
    SELECT DISTINCT * FROM (
        SELECT setting_id, interval_s AS width, match_pattern, unnest(levels) AS level
        FROM report_settings
    )
    WHERE level <> ''
),
tokens AS (
    SELECT string_split(rtrim(line, ' '), ' ')[-1] AS last_token,
        unnest(list_distinct(string_split(line, ' '))) AS level
    FROM log_lines
),
searched AS (
    SELECT setting_id, level, TRY(regexp_extract_all(last_token, match_pattern)) AS found,
        [length(text) FOR text IN found IF text <> ''] AS lengths
    FROM tokens JOIN words USING (level)
)
SELECT setting_id, level, count(*) AS n_lines, sum(len(lengths))::BIGINT AS n_matches,
    max(list_max(lengths))::INT AS max_len
FROM searched
WHERE len(lengths) > 0
GROUP BY ALL
