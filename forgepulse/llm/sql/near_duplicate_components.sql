WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
    ]) AS shingles
    FROM texts
),
postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other, count(*) = a.size AND count(*) = b.size AS is_equal
    FROM postings a JOIN postings b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
    least(doc_id, (SELECT min(other) FROM links WHERE links.doc_id = sets.doc_id AND is_equal))
        AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
