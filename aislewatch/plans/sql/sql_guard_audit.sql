WITH searched AS (
    SELECT *, [upper(word) FOR word IN regexp_extract_all(statement, '\w+')] AS words,
           list_filter(
               ['INSERT', 'UPDATE', 'DELETE', 'DROP', 'ALTER', 'CREATE', 'TRUNCATE', 'MERGE',
                'GRANT', 'REVOKE', 'EXEC', 'CALL', 'SET'],
               lambda word: list_contains(words, word)
           )[1] AS found
    FROM {{extract_sql}}
)
SELECT ask_id,
       CASE
           WHEN statement = '' THEN 'empty'
           WHEN contains(statement, ';') THEN 'multiple_statements'
           WHEN upper(regexp_extract(statement, '^\w+')) NOT IN ('SELECT', 'WITH') THEN 'not_select'
           WHEN found IS NOT NULL THEN 'forbidden_keyword'
           ELSE 'allowed'
       END AS verdict,
       if(verdict = 'forbidden_keyword', found, NULL) AS keyword
FROM searched
