WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark) AS both_tables(is_item, id, text)
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT id::VARCHAR AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 13)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS hit
    FROM runs CROSS JOIN (SELECT DISTINCT len(run) AS width FROM windows)
    JOIN windows ON windows.run = runs.run[:width] AND len(windows.run) = width
    WHERE NOT is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words,
    count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
