-- Each host's runs of adjacent error intervals.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
intervals AS (
    SELECT host_id, time_bucket(INTERVAL 3 SECOND, ts) AS opening, count(*) AS n
    FROM records
    WHERE level = 'ERROR'
    GROUP BY ALL
),
numbered AS (
    SELECT *, epoch(opening) - 3 * row_number() OVER (PARTITION BY host_id ORDER BY opening) AS run
    FROM intervals
)
SELECT host_id, min(opening) AS burst_start, max(opening) + INTERVAL 3 SECOND AS burst_end,
    sum(n)::BIGINT AS n_errors, max(n) AS peak
FROM numbered
GROUP BY host_id, run
