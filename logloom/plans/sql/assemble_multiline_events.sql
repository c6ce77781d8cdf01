-- Each header with the lines that continue it.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
events AS (
    SELECT *, regexp_matches(line, '^\d\d:\d\d:\d\d\.\d{3} \[') AS is_header,
        count(*) FILTER (is_header) OVER (PARTITION BY file_id ORDER BY byte_offset) AS event_no
    FROM lines
)
SELECT file_id, min(byte_offset) AS byte_offset, bool_or(is_header) AS has_header,
    count(*) AS n_lines, string_agg(line, chr(10) ORDER BY byte_offset) AS text
FROM events
GROUP BY file_id, event_no
