WITH routes AS MATERIALIZED {{graph_distances}},
lanes AS (FROM {{edge_segments}} WHERE is_lane),
on_lane AS (
    SELECT *, ((x - x0) * dx + (y - y0) * dy) / nullif(dx * dx + dy * dy, 0) AS along,
           least(greatest(coalesce(along, 0), 0), 1) AS share
    FROM telemetry JOIN lanes ON current_edge = edge_id
    WHERE isfinite(x) AND isfinite(y)
), off_lane AS (
    SELECT telemetry.* FROM telemetry ANTI JOIN lanes ON current_edge = edge_id
), exits AS (
    SELECT msg_id, from_node, share * length_m AS way_m FROM on_lane
    UNION ALL
    SELECT msg_id, to_node, (1 - share) * length_m FROM on_lane
    UNION ALL
    SELECT msg_id, node_id, 0 FROM (WITH telemetry AS (FROM off_lane) FROM {{nearest_node}})
)
SELECT msg_id, if(min(way_m + distance_m) < 1e-9, 0, min(way_m + distance_m)) AS dist_to_goal
FROM telemetry
LEFT JOIN exits USING (msg_id)
LEFT JOIN routes ON routes.from_node = exits.from_node AND routes.to_node = goal_node
GROUP BY msg_id
