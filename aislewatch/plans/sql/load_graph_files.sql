WITH entries AS (
    SELECT file_id, list_name, entry.key::INT AS list_pos, entry.value AS item,
           [if(json_type(item -> name) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               try_cast(item -> name AS DOUBLE), NULL)
            FOR name IN ['x', 'y', 'length', 'capacity']] AS numbers
    FROM {{config_documents}}, (VALUES ('nodes'), ('edges')) AS lists(list_name),
         json_each(document -> list_name) AS entry
    WHERE kind = 'graph' AND json_type(document -> list_name) = 'ARRAY'
), nodes AS (
    SELECT file_id, item ->> 'id' AS node_id, numbers[1] AS x, numbers[2] AS y
    FROM entries
    WHERE list_name = 'nodes'
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY file_id, node_id)
), edges AS (
    SELECT file_id, list_pos, item ->> 'id' AS edge_id, item ->> 'from' AS from_node,
           item ->> 'to' AS to_node, numbers[4]::INT AS capacity, numbers[3] AS length_m
    FROM entries
    WHERE list_name = 'edges'
)
SELECT edges.*, a.x AS from_x, a.y AS from_y, b.x AS to_x, b.y AS to_y,
       coalesce(a.x + a.y + b.x + b.y IS NOT NULL AND length_m >= 0, false) AS usable
FROM edges
LEFT JOIN nodes a ON a.file_id = edges.file_id AND a.node_id = from_node
LEFT JOIN nodes b ON b.file_id = edges.file_id AND b.node_id = to_node
