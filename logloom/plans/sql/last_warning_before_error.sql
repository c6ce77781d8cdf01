-- Each error with its host's latest warning of the ten minutes before.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
warnings AS (
    SELECT DISTINCT ON (host_id, ts) * FROM records WHERE level = 'WARN' ORDER BY record_id DESC
),
latest AS (
    SELECT e.*, CASE WHEN w.ts >= e.ts - INTERVAL 10 MINUTE THEN w.record_id END AS warning_id
    FROM records e ASOF LEFT JOIN warnings w ON e.host_id = w.host_id AND e.ts >= w.ts
    WHERE e.level = 'ERROR'
)
SELECT e.record_id, e.host_id, e.ts, warning_id, w.message AS warning_message,
    epoch_us(e.ts) - epoch_us(w.ts) AS lead_us
FROM latest e LEFT JOIN warnings w ON warning_id = w.record_id
