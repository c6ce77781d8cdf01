-- Lines at most three places from an error line.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS place FROM lines
)
SELECT near.file_id, near.byte_offset, min(abs(near.place - bad.place))::INT AS distance, near.line
FROM placed near JOIN placed bad ON near.file_id = bad.file_id
    AND near.place BETWEEN bad.place - 3 AND bad.place + 3
WHERE list_contains(string_split(bad.line, ' '), 'ERROR')
GROUP BY ALL
