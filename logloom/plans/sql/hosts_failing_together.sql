-- Pairs of hosts with at least three error minutes in common.
WITH minutes AS (
    SELECT DISTINCT host_id, date_trunc('minute', ts) AS minute_start
    FROM log_records
    WHERE level = 'ERROR'
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY host_id) AS n FROM minutes
),
pairs AS (
    SELECT a.host_id AS host_a, b.host_id AS host_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b
    FROM sized a JOIN sized b USING (minute_start)
    GROUP BY ALL
    HAVING n_shared >= 3
)
SELECT *, n_shared / (n_a + n_b - n_shared) AS overlap FROM pairs WHERE host_a < host_b
