-- Saved counts as lines of the interval report.
WITH saved AS (
    SELECT run_id, split_part(line, ' ', 1)::BIGINT AS bucket,
        split_part(split_part(line, ' ', 2), ',', 1) AS level,
        trim(split_part(line, ',', 2))::BIGINT AS n,
        concat_ws(':', bucket * 3 // 3600, bucket * 3 // 60 % 60, bucket * 3 % 60) AS interval_start
    FROM saved_counts
    WHERE kind = 'all' AND regexp_full_match(line, '[0-9]{1,9} [^ ,]+,-?[0-9]{1,10} *')
)
SELECT run_id, bucket, interval_start, level, n,
    interval_start || '  ' || level || ',' || n AS report_line
FROM saved
