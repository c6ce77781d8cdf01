-- Minutes with errors more than three deviations above the hour before.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
minutes AS (
    SELECT host_id, date_trunc('minute', ts) AS minute_start, count(*) AS n
    FROM records
    WHERE level = 'ERROR'
    GROUP BY ALL
),
sums AS (
    SELECT *, coalesce(sum(n) OVER recent, 0) AS s, coalesce(sum(n * n) OVER recent, 0) AS q
    FROM minutes
    WINDOW recent AS (
        PARTITION BY host_id ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT host_id, minute_start, n, s / 60 AS baseline_mean, sqrt(60 * q - s * s) / 60 AS baseline_sd
FROM sums
WHERE n >= 3 AND 60 * n > s AND (60 * n - s) * (60 * n - s) > 9 * (60 * q - s * s)
