WITH RECURSIVE spelled AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_id, doc_id, list_distinct([
        array_to_string(words[i : i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words) + 1, 2)))]) AS shingles
    FROM spelled
), held AS MATERIALIZED (
    SELECT row_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row_id AS source, b.row_id AS target
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.row_id != b.row_id
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_id, doc_id AS other FROM sets
    UNION
    SELECT target, other FROM reached JOIN links ON source = row_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT row_id, min(other) AS component_id FROM reached GROUP BY row_id) USING (row_id)
