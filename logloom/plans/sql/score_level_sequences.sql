-- The surprise of each later thread-day under the step counts of the earlier ones.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
steps AS (
    SELECT host_id, thread, ts::DATE AS log_date, level,
        lag(level) OVER (PARTITION BY host_id, thread, log_date ORDER BY ts, record_id) AS previous
    FROM records
    WHERE thread IS NOT NULL AND level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
    QUALIFY previous IS NOT NULL
),
learned AS (
    SELECT previous, level, count(*) AS n FROM steps WHERE log_date < '2025-03-12' GROUP BY ALL
),
costs AS (
    SELECT *, -ln((coalesce(n, 0) + 1) / (coalesce(total, 0) + 4)) AS step_cost
    FROM steps
    LEFT JOIN learned USING (previous, level)
    LEFT JOIN (SELECT previous, sum(n) AS total FROM learned GROUP BY previous) USING (previous)
    WHERE log_date >= '2025-03-12'
)
SELECT host_id, thread, log_date, count(*) AS n_steps, avg(step_cost) AS surprise,
    max(step_cost) AS worst_step
FROM costs
GROUP BY ALL
