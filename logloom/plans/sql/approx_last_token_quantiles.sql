-- Nearest-rank quantiles of last-token length by service and level.
WITH measured AS (
    SELECT *, string_split(rtrim(line, ' '), ' ')[-1] AS last_token,
        length(regexp_replace(last_token, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS token_len
    FROM log_lines
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM measured)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
),
sorted AS (
    SELECT coalesce(service, '(unknown)') AS service, level,
        list(token_len ORDER BY token_len) AS lengths
    FROM hits LEFT JOIN log_hosts USING (host_id)
    GROUP BY ALL
)
SELECT service, level, pct, len(lengths) AS n, lengths[(pct * n + 99) // 100] AS token_len
FROM (SELECT *, unnest([50, 90, 99]) AS pct FROM sorted)
