-- Each thread's runs of equal records.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY host_id, thread ORDER BY ts, record_id)
        - row_number() OVER (
            PARTITION BY host_id, thread, level, logger, message ORDER BY ts, record_id
        ) AS run
    FROM records
)
SELECT first(record_id ORDER BY ts, record_id) AS record_id, host_id, level, message,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
FROM numbered
GROUP BY host_id, thread, level, logger, message, run
