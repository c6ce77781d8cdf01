-- The stretches of each file that no line covers.
WITH listed AS (
    SELECT DISTINCT ON (file_id) file_id, size_bytes FROM log_files ORDER BY listed_at DESC
),
spans AS (
    SELECT file_id, byte_offset, byte_offset + strlen(line) + 1 AS span_end FROM log_lines
    UNION
    SELECT file_id, size_bytes, size_bytes FROM listed WHERE size_bytes IS NOT NULL
)
SELECT file_id, coalesce(max(span_end) OVER earlier, 0) AS first_byte,
    byte_offset - first_byte AS n_bytes
FROM spans
WINDOW earlier AS (
    PARTITION BY file_id ORDER BY byte_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY n_bytes > 0
