WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), starts AS (
    SELECT *, unnest(range(1, len(words) - width + 2)) AS start
    FROM texts, (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0)
    WHERE NOT is_item OR width = least(len(words), 10)
), passages AS MATERIALIZED (
    SELECT row_no, id, is_item, start, width, array_to_string(words[start:start + width - 1], ' ') AS passage FROM starts
), hit_words AS (
    SELECT doc.row_no, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM passages doc JOIN passages item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT any_value(id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hit_words USING (row_no)
WHERE NOT is_item
GROUP BY row_no
