-- Each task's first start and the first finish that follows.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
steps AS (
    SELECT host_id, ts, split_part(message, ' ', 2) AS task, message LIKE '%started' AS is_start,
        min(ts) FILTER (is_start) OVER (PARTITION BY host_id, task) AS started_at
    FROM records
    WHERE regexp_full_match(message, 'task [0-9]+ (started|finished)')
),
tasks AS (
    SELECT host_id, task, count(*) FILTER (is_start) AS n_starts, started_at,
        min(ts) FILTER (NOT is_start AND ts >= coalesce(started_at, ts)) AS finished_at
    FROM steps
    GROUP BY ALL
)
SELECT *, epoch_us(finished_at) - epoch_us(started_at) AS duration_us,
    CASE WHEN n_starts = 0 THEN 'no_start' WHEN finished_at IS NULL THEN 'open' ELSE 'done' END
        AS status
FROM tasks
