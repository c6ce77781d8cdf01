-- Hits by service and site, with subtotals.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
measured AS (
    SELECT *, string_split(rtrim(line, ' '), ' ')[-1] AS last_token,
        length(regexp_replace(last_token, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS token_len
    FROM lines
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM measured)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
),
located AS (
    SELECT coalesce(service, '(unknown)') AS service, coalesce(site, '(unknown)') AS site, level,
        host_id, token_len, unnest(['both', 'service', 'site', 'fleet']) AS scope
    FROM hits LEFT JOIN log_hosts USING (host_id)
)
SELECT scope, CASE WHEN scope IN ('both', 'service') THEN service ELSE '(all)' END AS service,
    CASE WHEN scope IN ('both', 'site') THEN site ELSE '(all)' END AS site, level, count(*) AS n,
    count(DISTINCT host_id) AS n_hosts, max(token_len) AS max_len
FROM located
GROUP BY ALL
