-- The lines that have all words of a search.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
words AS (
    SELECT file_id, byte_offset, lower(unnest(regexp_extract_all(line, '[A-Za-z]+'))) AS word
    FROM lines
),
wanted AS (
    SELECT phrase, unnest(string_split(phrase, ' ')) AS word
    FROM (VALUES ('timeout replica'), ('request failed status'), ('lease shard')) phrases(phrase)
)
SELECT phrase AS search, file_id, byte_offset, count(*)::INT AS n_occurrences
FROM words JOIN wanted USING (word)
GROUP BY phrase, file_id, byte_offset
HAVING count(DISTINCT word) = len(string_split(phrase, ' '))
