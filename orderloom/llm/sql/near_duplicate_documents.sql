WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
)
, shingles AS (
    SELECT DISTINCT doc_id,
        unnest(if(len(words) < 2, words, [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingle
    FROM worded
)
, sizes AS (SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id)
, links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
)
, reached AS (
    SELECT doc_id, doc_id AS target FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
