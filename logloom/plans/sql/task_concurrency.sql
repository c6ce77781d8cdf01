-- The most tasks of a host that are running when one of them starts.
WITH steps AS (
    SELECT host_id, ts, split_part(message, ' ', 2) AS task, message LIKE '%started' AS is_start,
        min(ts) FILTER (is_start) OVER (PARTITION BY host_id, task) AS started_at
    FROM log_records
    WHERE regexp_full_match(message, 'task [0-9]+ (started|finished)')
),
tasks AS (
    SELECT host_id, task, started_at, min(ts) AS finished_at
    FROM steps
    WHERE NOT is_start AND ts >= started_at
    GROUP BY ALL
    HAVING finished_at > started_at
),
loads AS (
    SELECT *, (
        SELECT count(*) FROM tasks o
        WHERE o.host_id = t.host_id AND o.started_at <= t.started_at
            AND t.started_at < o.finished_at
    ) AS running
    FROM tasks t
)
SELECT host_id, count(*) AS n_tasks, max(running) AS peak,
    first(started_at ORDER BY running DESC, started_at) AS peak_at
FROM loads
GROUP BY host_id
