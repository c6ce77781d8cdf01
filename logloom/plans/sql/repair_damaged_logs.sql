-- Every distinct line, with its clock mended where that is needed and possible.
WITH starts AS (
    SELECT DISTINCT file_id, byte_offset, line,
        '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}' AS valid_time,
        regexp_extract(
            translate(line, '０１２３４５６７８９', '0123456789'),
            '^( *(?:\d{4}-\d\d-\d\d )?(\d\d)[:-](\d\d)[:-](\d\d)(?:[.,](\d{3}))?[ \t])',
            ['whole', 'h', 'm', 's', 'ms']
        ) AS found
    FROM log_lines
),
clocked AS (
    SELECT *, concat_ws(':', found.h, found.m, found.s) || '.'
        || rpad(coalesce(found.ms, ''), 3, '0') AS clock
    FROM starts
)
SELECT file_id, byte_offset,
    CASE
        WHEN regexp_full_match(split_part(line, ' ', 1), valid_time) THEN 'valid'
        WHEN regexp_full_match(clock, valid_time) THEN 'repaired'
        WHEN list_has_any(string_split(line, ' '), ['ERROR', 'WARN', 'INFO', 'DEBUG'])
            THEN 'set_aside'
        ELSE 'other'
    END AS status,
    if(status = 'repaired', clock || ' ' || line[length(found.whole) + 1:], line) AS line
FROM clocked
