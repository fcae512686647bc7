WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
places AS (
    SELECT is_item, id, row_no, n_words, first,
           list(word) OVER (PARTITION BY row_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, row_no, len(words) AS n_words, unnest(range(len(words))) AS first, unnest(words) AS word FROM texts)
),
windows AS (
    SELECT id, len(ahead) AS width, ahead AS phrase FROM places WHERE is_item AND len(ahead) = least(10, n_words)
),
phrases AS (
    SELECT row_no, first, width, ahead[1:width] AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM places WHERE NOT is_item)
),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(id::VARCHAR))) AS items
    FROM (SELECT row_no, id, unnest(range(first, first + width)) AS word_no FROM phrases JOIN windows USING (width, phrase))
    GROUP BY row_no
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
