-- Closed tickets merged into outages per host, and totalled per service.
WITH tickets AS (
    SELECT *, NOT EXISTS (
        SELECT * FROM outages o
        WHERE o.host_id = t.host_id AND o.started_at < t.started_at AND t.started_at <= o.ended_at
    ) AS opens
    FROM outages t
    WHERE ended_at > started_at
),
placed AS (
    SELECT *, max(started_at) FILTER (opens)
        OVER (PARTITION BY host_id ORDER BY started_at) AS down_from
    FROM tickets
),
merged AS (
    SELECT host_id, count(*) AS n, (epoch_us(max(ended_at)) - epoch_us(down_from)) / 1e6 AS down_s
    FROM placed
    GROUP BY host_id, down_from
)
SELECT coalesce(service, '(unknown)') AS service, count(DISTINCT host_id) AS n_hosts,
    sum(n)::BIGINT AS n_tickets, count(*) AS n_outages, sum(down_s) AS downtime_s,
    avg(down_s) AS mean_repair_s
FROM merged LEFT JOIN log_hosts USING (host_id)
GROUP BY 1
