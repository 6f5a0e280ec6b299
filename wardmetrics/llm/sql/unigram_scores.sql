-- Each document's log10 probability under the word counts of the training fold. '' is the end.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        -- CRC-32 of the id's digits, bit by bit; 3988292384 is the reflected polynomial.
        SELECT *, xor(4294967295, list_reduce(
            [4294967295] || flatten(list_transform(
                string_split(doc_id::VARCHAR, ''),
                lambda digit: [ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
            lambda crc, added: xor(xor(crc, added) >> 1, (xor(crc, added) & 1) * 3988292384)
        )) % 5 = 1 AS held_out
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (SELECT sum(seen) + 0.5 * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
