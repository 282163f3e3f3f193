WITH texts AS (
    SELECT side, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
places AS (
    SELECT side, id, n_words, place, list(word) OVER ahead AS next_words
    FROM (SELECT side, id, number, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT *, row_number() OVER () AS number FROM texts))
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
item_windows AS (
    SELECT id AS item_id, next_words AS passage
    FROM places WHERE side = 'item' AND len(next_words) = least(n_words, 10)),
runs AS (
    SELECT id AS doc_id, place, next_words[:length] AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM item_windows)) AS length
          FROM places WHERE side = 'document')),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS word
          FROM runs JOIN item_windows USING (passage))
    GROUP BY doc_id)
SELECT id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON doc_id = id
WHERE side = 'document'
