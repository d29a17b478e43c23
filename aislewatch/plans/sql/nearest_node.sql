WITH measured AS NOT MATERIALIZED (
    SELECT msg_id, node_id, list_pos, sqrt((t.x - n.x) ** 2 + (t.y - n.y) ** 2) AS distance
    FROM telemetry t, graph_nodes n
    WHERE isfinite(t.x) AND isfinite(t.y) AND isfinite(n.x) AND isfinite(n.y)
), nearest AS (
    SELECT msg_id, arg_min(node_id, (list_pos, node_id)) AS node_id, min(distance) AS distance
    FROM measured
    JOIN (SELECT msg_id, min(distance) AS smallest FROM measured GROUP BY msg_id) USING (msg_id)
    WHERE distance <= smallest + 1e-9
    GROUP BY msg_id
)
SELECT msg_id, node_id, if(distance < 1e-9, 0, distance) AS distance_m
FROM telemetry LEFT JOIN nearest USING (msg_id)
