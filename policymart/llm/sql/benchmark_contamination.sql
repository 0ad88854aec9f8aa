WITH texts AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
runs AS (
    SELECT is_item, id, start, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (
        SELECT is_item, id, words, width, unnest(range(1, len(words) - width + 2)) AS start
        FROM texts
        JOIN (SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item) AS widths
            ON width > 0 AND (NOT is_item OR width = least(len(words), 13))
    )
),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item::VARCHAR)) AS items
    FROM (
        SELECT doc.id, item.id AS item, unnest(range(doc.start, doc.start + doc.width)) AS place
        FROM runs AS doc JOIN runs AS item USING (phrase)
        WHERE item.is_item AND NOT doc.is_item
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
