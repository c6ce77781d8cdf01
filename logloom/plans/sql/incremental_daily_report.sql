-- Hits, longest last token and loads per day and level.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
dated AS (
    SELECT *,
        TRY_CAST(regexp_extract(file_name, '\.(\d{4}-\d\d-\d\d)\.log$', 1) AS DATE) AS log_date
    FROM lines
),
measured AS (
    SELECT *, string_split(rtrim(line, ' '), ' ')[-1] AS last_token,
        length(regexp_replace(last_token, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS token_len
    FROM dated
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM measured)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
)
SELECT log_date, level, count(*) AS n, max(token_len) AS max_len,
    count(DISTINCT coalesce(shipped_at::DATE::VARCHAR, 'manual'))::INT AS n_loads
FROM hits
WHERE log_date IS NOT NULL
GROUP BY ALL
