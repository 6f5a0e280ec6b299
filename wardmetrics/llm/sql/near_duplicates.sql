-- Groups of documents linked by sharing four fifths of their four-word shingles.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda place: array_to_string(words[place:place + 3], ' '))) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
