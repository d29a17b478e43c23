-- The exact unigram figures that stand beside the Bloom filter's score.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), folds AS (
    -- CRC-32 of the id's digits, bit by bit: each byte is followed by seven zeros.
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
        4294967295)) % 10 = 0 AS held_out
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
