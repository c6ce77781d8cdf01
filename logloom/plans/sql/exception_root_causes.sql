-- Stack traces by their first and last exception class.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
events AS (
    SELECT *, regexp_matches(line, '^\d\d:\d\d:\d\d\.\d{3} \[') AS is_header,
        count(*) FILTER (is_header) OVER (PARTITION BY file_id ORDER BY byte_offset) AS event_no
    FROM lines
),
named AS (
    SELECT *,
        regexp_extract(line, '^(?:Caused by: )?([A-Za-z0-9_.$]+(Exception|Error))(:|$)', 1) AS name
    FROM events
),
traces AS (
    SELECT file_id, arg_min(name, byte_offset) AS thrown_class,
        arg_max(name, byte_offset) AS root_class, count(*) AS depth
    FROM named
    WHERE name <> ''
    GROUP BY file_id, event_no
)
SELECT thrown_class, root_class, count(*) AS n_events, count(DISTINCT file_id) AS n_files,
    max(depth)::INT AS max_depth
FROM traces
GROUP BY ALL
