-- The counts behind the fixed quality rules.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
                    lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest(list_transform(range(1, len(words) - 1),
                              lambda i: array_to_string(words[i:i + 2], ' '))) AS phrase
    FROM split
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS word
    FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated FROM covered GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
