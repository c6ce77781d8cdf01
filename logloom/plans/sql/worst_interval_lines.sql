-- All lines of the ten intervals with the most errors.
WITH clocked AS (
    SELECT *, line[1:2]::BIGINT * 3600 + line[4:5]::BIGINT * 60 + line[7:8]::BIGINT AS seconds,
        seconds // 3 AS bucket
    FROM log_lines
    WHERE regexp_matches(line, '^[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}')
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM clocked)
    WHERE level = 'ERROR'
),
worst AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, bucket))::INT AS position, bucket,
        count(*) AS n_errors
    FROM hits
    GROUP BY bucket
    QUALIFY position <= 10
)
SELECT worst.*, file_id, byte_offset, host_id, line FROM worst JOIN clocked USING (bucket)
