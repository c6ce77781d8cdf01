-- Saved error counts ranked within their run.
WITH saved AS (
    SELECT run_id, split_part(line, ' ', 1)::BIGINT AS bucket,
        split_part(split_part(line, ' ', 2), ',', 1) AS level,
        trim(split_part(line, ',', 2))::BIGINT AS n,
        concat_ws(':', bucket * 3 // 3600, bucket * 3 // 60 % 60, bucket * 3 % 60) AS interval_start
    FROM saved_counts
    WHERE kind = 'error' AND regexp_full_match(line, '[0-9]{1,9} [^ ,]+,-?[0-9]{1,10} *')
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, bucket, level) AS position,
    n, bucket, interval_start, level, n || ',' || interval_start || '  ' || level AS report_line
FROM saved
