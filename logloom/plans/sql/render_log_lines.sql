-- Each record in both layouts. A logger is tried with ever more packages cut.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
printed AS (
    SELECT *, coalesce(level, 'null') AS word, coalesce(message, 'null') AS text,
        strftime(ts, '%H:%M:%S.%g') || ' [' || coalesce(thread, 'null') || '] ' || word
            || repeat(' ', greatest(5 - length(word), 0)) AS head
    FROM records
),
shortened AS (
    SELECT *, string_split(logger, '.') AS segments, [
        array_to_string([segment[1] FOR segment IN segments[:cut]] || segments[cut + 1:], '.')
        FOR cut IN range(len(segments))
    ] AS forms
    FROM printed
)
SELECT record_id, head || ' - ' || text AS line_a,
    head || ' ' || coalesce([form FOR form IN forms IF length(form) <= 36][1], forms[-1], 'null')
        || ' - ' || text AS line_b
FROM shortened
