-- On-time warnings with the errors that follow in their thread within a minute.
WITH records AS (
    SELECT DISTINCT * FROM log_records WHERE shipped_at <= ts + INTERVAL 10 MINUTE
)
SELECT w.record_id AS warning_id, e.record_id AS error_id, host_id, thread,
    epoch_us(e.ts) - epoch_us(w.ts) AS lead_us
FROM records w JOIN records e USING (host_id, thread)
WHERE w.level = 'WARN' AND e.level = 'ERROR' AND e.ts BETWEEN w.ts AND w.ts + INTERVAL 1 MINUTE
