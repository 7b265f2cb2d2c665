WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[first:first + 9], ' ') FOR first IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM texts WHERE kind = 'item' AND len(words) > 0
), runs AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS place FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE kind = 'document'
