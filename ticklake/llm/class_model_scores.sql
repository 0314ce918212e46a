WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           -- Each digit of the id, followed by seven steps without input: CRC-32 takes a byte in eight steps.
           flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                    FOR digit IN string_split(doc_id::VARCHAR, '')]) AS steps
    FROM documents
), checksummed AS (
    SELECT *, xor(4294967295, list_reduce(
        steps, lambda crc, input: xor(xor(crc, input) >> 1, (xor(crc, input) & 1) * 3988292384), 4294967295
    )) AS crc
    FROM numbered
), tokens AS (
    -- No word is empty, so the empty token can stand for the end.
    SELECT row_no, doc_id, coalesce(crc % 7 = 2, false) AS held_out,
           unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM checksummed
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, n
