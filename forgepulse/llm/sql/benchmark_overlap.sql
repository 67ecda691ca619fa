WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL
        SELECT 'item', item_id, text FROM benchmark
    )
),
sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE kind = 'item' AND len(words) > 0
),
windows AS (
    SELECT kind, id, size, unnest(starts) AS start, unnest(phrases) AS phrase
    FROM (
        SELECT kind, id, size,
            range(1, len(words) - size + 2) AS starts,
            [array_to_string(words[i:i + size - 1], ' ') FOR i IN starts] AS phrases
        FROM texts JOIN sizes ON kind = 'document' OR size = least(len(words), 10)
    )
),
hits AS (
    SELECT found.id, item.id AS item_id, unnest(range(found.start, found.start + size)) AS word
    FROM windows found JOIN windows item USING (phrase, size)
    WHERE found.kind = 'document' AND item.kind = 'item'
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE kind = 'document'
GROUP BY id, len(words)
