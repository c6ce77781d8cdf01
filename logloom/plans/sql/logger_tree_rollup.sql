-- Totals for every logger and every package above it.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
prefixes AS (
    SELECT *, unnest(range(1, length(logger) + 1)) AS size FROM records
),
nodes AS (
    SELECT *, logger[:size] AS node FROM prefixes WHERE logger[size + 1] IN ('.', '')
)
SELECT node, len(string_split(node, '.'))::INT AS depth, count(*) AS n,
    count(*) FILTER (logger = node) AS n_own, count(*) FILTER (level = 'ERROR') AS n_errors,
    count(*) FILTER (level = 'DEBUG') AS n_debug,
    coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes
FROM nodes
GROUP BY node
