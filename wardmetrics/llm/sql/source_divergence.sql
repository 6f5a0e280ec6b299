WITH named AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM named
), vocabulary AS (
    SELECT lang, term,
           1 + 1000000000 * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM occurrences
    GROUP BY lang, term
    HAVING count(DISTINCT doc_id) >= 10
), shares AS (
    SELECT lang, source, term, q, count(doc_id) AS uses,
           1 + 1000000000 * (uses + 2) // sum(uses + 2) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM named)
    LEFT JOIN vocabulary USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY lang, source, term, q
), valued AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p))::BIGINT AS value
    FROM shares a
    JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT
    FROM shares
    WHERE uses > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM valued
QUALIFY part = 'pair' OR rank <= 10
