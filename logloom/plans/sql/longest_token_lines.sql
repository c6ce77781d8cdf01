-- The ten lines with the longest last token per level.
WITH measured AS (
    SELECT *, string_split(rtrim(line, ' '), ' ')[-1] AS last_token,
        length(regexp_replace(last_token, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS token_len
    FROM log_lines
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM measured)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
)
SELECT level, (row_number() OVER longest_first)::INT AS position, file_id, byte_offset, token_len,
    last_token
FROM (SELECT DISTINCT * FROM hits)
WINDOW longest_first AS (PARTITION BY level ORDER BY token_len DESC, file_id, byte_offset)
QUALIFY position <= 10
