-- Damage in each run's saved counts, and the buckets on whose errors its two files disagree.
WITH lines AS (
    SELECT run_id, kind, line, count(*) AS copies
    FROM saved_counts
    WHERE kind IN ('all', 'error')
    GROUP BY ALL
),
parsed AS (
    SELECT *,
        regexp_extract(line, '^([0-9]{1,9}) ([^ ,]+),(-?[0-9]{1,10}) *$', ['b', 'l', 'n']) AS part,
        TRY_CAST(part['b'] AS BIGINT) AS bucket, TRY_CAST(part['n'] AS BIGINT) AS n,
        CASE WHEN part['l'] = 'ERROR' AND n > 0 THEN n ELSE 0 END AS errors
    FROM lines
),
balanced AS (
    SELECT *, sum(if(kind = 'all', errors, -errors)) OVER (PARTITION BY run_id, bucket) AS balance
    FROM parsed
)
SELECT run_id, sum(copies)::BIGINT AS n_lines, sum(copies - 1)::BIGINT AS n_repeated,
    count(*) FILTER (n IS NULL) AS n_malformed, count(*) FILTER (n < 0) AS n_overflowed,
    sum(if(kind = 'all', errors, 0))::BIGINT AS errors_in_all,
    sum(if(kind = 'error', errors, 0))::BIGINT AS errors_in_error,
    count(DISTINCT bucket) FILTER (balance <> 0) AS n_disagreeing
FROM balanced
GROUP BY run_id
