WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark)
), passages AS (
    SELECT doc_id, item_id, unnest(range(len(words))) AS place, len(words) AS n_words,
           unnest(list_transform(range(len(words)), lambda i: words[i + 1:i + 10])) AS passage
    FROM texts
), occurrences AS (
    SELECT d.doc_id, w.item_id, unnest(range(d.place, d.place + len(w.passage))) AS place
    FROM (SELECT * FROM passages WHERE doc_id IS NOT NULL) d
    JOIN (SELECT * FROM passages WHERE doc_id IS NULL AND (place = 0 OR place + 10 <= n_words)) w
      ON d.passage[1] = w.passage[1] AND d.passage[:len(w.passage)] = w.passage
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM occurrences
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
