WITH parsed AS (
    SELECT ask_id, side, CASE WHEN json_valid(text) THEN text::JSON END AS result
    FROM (
        SELECT ask_id, unnest(['expected', 'returned']) AS side,
               unnest([expected_rows, returned_rows]) AS text
        FROM question_log
    )
), readable AS (
    FROM parsed
    WHERE json_type(result) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(result, '$[*]'))
), result_rows AS (
    SELECT ask_id, side, generate_subscripts(result -> '$[*]', 1) AS row_no,
           unnest(result -> '$[*]') AS object
    FROM readable
), typed AS MATERIALIZED (
    SELECT ask_id, side, row_no,
           [{'kind': json_type(cell), 'text': cell ->> '$', 'number': try_cast(cell AS DOUBLE)}
            FOR cell IN json_extract(object, '$.*')] AS cells
    FROM result_rows
), matched AS (
    SELECT e.ask_id, count(DISTINCT e.row_no) AS n
    FROM typed e JOIN typed r ON r.ask_id = e.ask_id AND e.side = 'expected' AND r.side = 'returned'
    WHERE len(list_filter(e.cells, lambda wanted: len(list_filter(r.cells, lambda given: CASE
        WHEN wanted.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN given.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND abs(given.number - wanted.number) <= 0.5
        ELSE given.text IS NOT DISTINCT FROM wanted.text
            AND (given.kind = wanted.kind OR wanted.kind = 'VARCHAR' AND given.kind LIKE '%BIGINT')
    END)) = 0)) = 0
    GROUP BY e.ask_id
)
SELECT ask_id, json_array_length(result)::INT AS n_expected,
       if(result IS NULL, NULL, coalesce(n, 0))::INT AS n_matched,
       coalesce(error_text IS NULL AND n_expected = n_matched, false) AS correct
FROM question_log
LEFT JOIN (FROM readable WHERE side = 'expected') USING (ask_id)
LEFT JOIN matched USING (ask_id)
