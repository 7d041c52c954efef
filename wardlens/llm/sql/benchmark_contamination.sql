WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
tokenised AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (
        SELECT id, words, least(len(words), 10) AS width, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
        FROM tokenised WHERE kind = 'item' AND len(words) > 0
    )
),
phrases AS (
    SELECT row_id, start, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (
        SELECT row_id, words, width, unnest(generate_series(1, len(words) - width + 1)) AS start
        FROM tokenised, (SELECT DISTINCT width FROM windows) WHERE kind = 'document'
    )
),
hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT row_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM tokenised LEFT JOIN hits USING (row_id)
WHERE kind = 'document'
