-- Minutes in which a service's last five minutes and last hour both hold at least 6% errors.
WITH records AS (
    SELECT DISTINCT record_id, coalesce(service, '(unknown)') AS service,
        date_trunc('minute', ts) AS minute_start, level = 'ERROR' AS is_error
    FROM log_records LEFT JOIN log_hosts USING (host_id)
),
rates AS (
    SELECT DISTINCT service, minute_start, count(*) FILTER (is_error) OVER past_hour AS n_errors,
        100 * count(*) FILTER (is_error) OVER just_now / count(*) OVER just_now AS short_burn,
        100 * count(*) FILTER (is_error) OVER past_hour / count(*) OVER past_hour AS long_burn
    FROM records
    WINDOW
        just_now AS (PARTITION BY service ORDER BY minute_start RANGE INTERVAL 4 MINUTE PRECEDING),
        past_hour AS (PARTITION BY service ORDER BY minute_start RANGE INTERVAL 59 MINUTE PRECEDING)
)
SELECT * FROM rates WHERE n_errors >= 5 AND short_burn >= 6 AND long_burn >= 6
