-- Each message's top-level fields: their JSON types, and their values as each column type.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM topic_messages
), fields AS (
    SELECT msg_id, field.key AS name, field.type AS kind, field.value
    FROM (FROM objects WHERE json_type(document) = 'OBJECT'), json_each(document) AS field
), typed AS (
    SELECT msg_id,
           map(list(name), list(kind)) AS kinds,
           map(list(name), list(value ->> '$')) AS texts,
           map(list(name), list(if(kind LIKE '%BIGINT', try_cast(value AS BIGINT), NULL))) AS integers,
           map(list(name), list(if(kind LIKE '%BIGINT' OR kind = 'DOUBLE', try_cast(value AS DOUBLE), NULL)))
               AS numbers,
           map(list(name), list(if(kind = 'BOOLEAN', try_cast(value AS BOOLEAN), NULL))) AS booleans,
           map(list(name), list(if(kind = 'ARRAY', value ->> '$[*]', NULL))) AS lists
    FROM fields
    GROUP BY msg_id
)
SELECT msg_id, received_ts, topic, coalesce(json_type(document) = 'OBJECT', false) AS is_object,
       typed.* EXCLUDE (msg_id)
FROM objects LEFT JOIN typed USING (msg_id)
