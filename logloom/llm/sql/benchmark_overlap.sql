-- Each document's words that lie in ten consecutive words of an item, or in all of a shorter one.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS MATERIALIZED (
    SELECT DISTINCT item_id, words[start:start + 9] AS wanted
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM split
          WHERE doc_id IS NULL AND len(words) > 0)
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
    WHERE doc_id IS NOT NULL
),
stretches AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS stretch
    FROM placed
),
prefixes AS (
    SELECT doc_id, place, stretch[:size] AS wanted
    FROM stretches JOIN (SELECT DISTINCT len(wanted) AS size FROM windows) ON size <= len(stretch)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(wanted))) AS hit
    FROM prefixes JOIN windows USING (wanted)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
