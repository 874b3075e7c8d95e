WITH texts AS (
    SELECT 'doc' AS side, row_number() OVER () AS row_id, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', NULL, item_id, text FROM benchmark
), spelled AS MATERIALIZED (
    SELECT side, row_id, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), passages AS MATERIALIZED (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM spelled
    WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT row_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM spelled, (SELECT DISTINCT width FROM passages)
    WHERE side = 'doc'
), hits AS (
    SELECT row_id, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS position
          FROM runs JOIN passages USING (phrase, width))
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.row_id IS NOT NULL AS contaminated
FROM spelled LEFT JOIN hits USING (row_id)
WHERE side = 'doc'
