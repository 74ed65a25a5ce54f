WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), cut AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT list(DISTINCT least(len(words), 10)) AS in_use FROM cut WHERE is_item AND len(words) > 0
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut WHERE NOT is_item
), following AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM places
), doc_windows AS (
    SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS passage
    FROM (SELECT *, unnest((SELECT in_use FROM lengths)) AS width FROM following)
    WHERE len(words) >= width
), item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM cut WHERE is_item AND len(words) > 0
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM doc_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM cut LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
