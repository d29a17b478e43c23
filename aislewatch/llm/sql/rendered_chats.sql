-- The text of each conversation that is no prefix of a longer one, nor a copy of an earlier one.
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), chats AS (
    SELECT conv_id, list(
        '<|im_start|>' || replace(role || chr(10) || text, '<|', '< |') || '<|im_end|>' || chr(10)
        ORDER BY turn NULLS FIRST, md5(length(role) || ':' || role || ':' || text)
    ) AS turns
    FROM turns GROUP BY conv_id
), continued AS (
    SELECT turns[:unnest(range(1, len(turns)))] AS turns FROM chats
)
SELECT min(conv_id) AS conv_id, count(*) AS n_copies, len(turns) AS n_turns,
    array_to_string(turns, '') AS text
FROM chats ANTI JOIN continued USING (turns)
GROUP BY turns
