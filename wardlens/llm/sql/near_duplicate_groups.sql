WITH RECURSIVE tokenised AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS start FROM tokenised WHERE len(words) > 0)
),
sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (SELECT * FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (SELECT * FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
