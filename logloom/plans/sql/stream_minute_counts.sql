-- On-time records per minute, service and level.
WITH records AS (
    SELECT DISTINCT * FROM log_records WHERE shipped_at <= ts + INTERVAL 10 MINUTE
)
SELECT date_trunc('minute', ts) AS minute_start, coalesce(service, '(unknown)') AS service, level,
    count(*) AS n
FROM records LEFT JOIN log_hosts USING (host_id)
WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
GROUP BY ALL
