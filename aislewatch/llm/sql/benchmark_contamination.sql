-- Every benchmark phrase against every place where its first word stands in a document.
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark)
        AS texts(is_item, id, text)
), phrases AS (
    SELECT id::VARCHAR AS item_id, unnest([words[n:n + 12] FOR n IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), places AS (
    SELECT id, n, list(word) OVER (PARTITION BY id ORDER BY n ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split WHERE NOT is_item)
), hits AS (
    SELECT id, item_id, unnest(range(n, n + len(phrase))) AS place
    FROM places JOIN phrases ON ahead[1] = phrase[1] AND ahead[:len(phrase)] = phrase
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
GROUP BY id, n_words
