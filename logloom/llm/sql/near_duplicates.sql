-- Components of the documents that share 80% of their word pairs, by comparing all that share one.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
pairs AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM pairs
    WHERE next_word IS NOT NULL OR n_words = 1
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY one, other
),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
