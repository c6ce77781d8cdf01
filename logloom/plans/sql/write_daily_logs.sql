-- The lines of the daily logs.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
printed AS (
    SELECT *, coalesce(level, 'null') AS word, coalesce(message, 'null') AS text,
        strftime(ts, '%H:%M:%S.%g') || ' [' || coalesce(thread, 'null') || '] ' || word
            || repeat(' ', greatest(5 - length(word), 0)) AS head
    FROM records
)
SELECT ts::DATE AS log_date,
    unnest(string_split_regex(head || ' - ' || text || chr(10), '\r\n|\r|\n')[:-2]) AS line
FROM printed
