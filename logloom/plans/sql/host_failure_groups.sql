-- Hosts connected by chains of shared error minutes.
WITH RECURSIVE minutes AS (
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
),
reached(host_id, host_a) AS (
    SELECT DISTINCT host_id, host_id FROM minutes
    UNION
    SELECT host_id, host_b
    FROM reached JOIN pairs USING (host_a)
    WHERE 10 * n_shared >= n_a + n_b - n_shared
)
SELECT host_id, min(host_a) AS group_id, count(*) AS group_size FROM reached GROUP BY host_id
