-- Nearest-rank percentiles of each host's delays.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
delays AS (
    SELECT host_id, epoch_us(shipped_at) - epoch_us(ts) AS delay FROM records
)
SELECT host_id, count(*) AS n,
    list(delay ORDER BY delay)[(50 * n + 99) // 100] AS p50_us,
    list(delay ORDER BY delay)[(95 * n + 99) // 100] AS p95_us,
    list(delay ORDER BY delay)[(99 * n + 99) // 100] AS p99_us,
    max(delay) AS max_us, count(*) FILTER (delay > 600000000) AS n_late,
    count(*) FILTER (delay < 0) AS n_early
FROM delays
GROUP BY host_id
