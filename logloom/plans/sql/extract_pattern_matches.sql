-- Every marker in every distinct line.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
searched AS (
    SELECT *, regexp_extract_all(line, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS found
    FROM lines
),
markers AS (
    SELECT file_id, byte_offset, generate_subscripts(found, 1)::INT AS match_no,
        unnest(found) AS match_text
    FROM searched
)
SELECT *, length(match_text)::INT AS match_len, count(*) OVER (PARTITION BY match_text) AS n_same
FROM markers
