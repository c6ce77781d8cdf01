-- What arrived of each file against its latest listing.
WITH lines AS (
    SELECT file_id, byte_offset, strlen(line) + 1 AS size, count(*) AS copies
    FROM log_lines
    GROUP BY ALL
),
placed AS (
    SELECT *, lag(byte_offset + size, 1, 0) OVER (PARTITION BY file_id ORDER BY byte_offset) AS due
    FROM lines
),
listed AS (
    SELECT DISTINCT ON (file_id) file_id, size_bytes AS listed_bytes, listed_at
    FROM log_files
    ORDER BY listed_at DESC
),
files AS (
    SELECT file_id, count(size) AS n_lines, coalesce(sum(copies - 1), 0)::BIGINT AS n_resent,
        coalesce(sum(size), 0)::BIGINT AS received_bytes,
        count(*) FILTER (byte_offset > due) AS n_gaps, listed_bytes, listed_at
    FROM placed FULL JOIN listed USING (file_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (listed_at), CASE
    WHEN listed_at IS NULL THEN 'unlisted'
    WHEN listed_bytes IS NULL THEN 'size_unknown'
    WHEN received_bytes > listed_bytes THEN 'excess'
    WHEN received_bytes < listed_bytes OR n_gaps > 0 THEN 'incomplete'
    ELSE 'complete' END AS status
FROM files
