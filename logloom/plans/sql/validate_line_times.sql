-- Each file's lines by the state of their clock.
WITH checked AS (
    SELECT file_id,
        regexp_matches(line, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}( |$)')
            AS is_valid,
        regexp_matches(line, '^[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}') AS has_clock,
        list_has_any(string_split(line, ' '), ['ERROR', 'WARN', 'INFO', 'DEBUG']) AS has_hit
    FROM log_lines
)
SELECT file_id, count(*) AS n_lines, count(*) FILTER (is_valid) AS n_valid,
    count(*) FILTER (has_clock AND NOT is_valid) AS n_loose,
    count(*) FILTER (NOT has_clock) AS n_no_clock,
    count(*) FILTER (has_hit AND NOT has_clock) AS n_fatal
FROM checked
GROUP BY file_id
