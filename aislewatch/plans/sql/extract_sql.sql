WITH texts AS (
    SELECT ask_id, coalesce(regexp_matches(reply, '(?s)```.*```'), false) AS fenced,
           if(fenced, regexp_extract(reply, '(?s)```(?:[sS][qQ][lL])?(.*?)```', 1), coalesce(reply, ''))
               AS text,
           '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$' AS padding
    FROM question_log
)
SELECT ask_id, fenced,
       regexp_replace(rtrim(regexp_replace(text, padding, '', 'g'), ';'), padding, '', 'g') AS statement
FROM texts
