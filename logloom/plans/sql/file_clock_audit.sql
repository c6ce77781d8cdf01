-- Steps of the clock between each file's consecutive lines with a real time.
WITH timed AS (
    SELECT DISTINCT file_id, byte_offset, epoch_ms(DATE '1970-01-01' + line[1:12]::TIME) AS millis
    FROM log_lines
    WHERE regexp_matches(line, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}')
),
steps AS (
    SELECT file_id,
        coalesce(millis - lag(millis) OVER (PARTITION BY file_id ORDER BY byte_offset), 0) AS step
    FROM timed
)
SELECT file_id, count(*) AS n_timed, count(*) FILTER (step < -1000) AS n_setbacks,
    max(-step)::INT AS max_setback_ms, max(step)::INT AS max_pause_ms
FROM steps
GROUP BY file_id
