WITH RECURSIVE moves AS (
    SELECT unnest([from_node, to_node]) AS here, unnest([to_node, from_node]) AS there, length_m
    FROM {{edge_segments}}
    WHERE is_lane
), best(from_node, to_node, distance_m) USING KEY (from_node, to_node) AS (
    SELECT node_id, node_id, 0::DOUBLE FROM graph_nodes
    UNION ALL
    SELECT best.from_node, there, min(best.distance_m + length_m)
    FROM best
    JOIN moves ON here = best.to_node
    LEFT JOIN recurring.best known ON known.from_node = best.from_node AND known.to_node = there
    WHERE known.distance_m IS NULL OR best.distance_m + length_m < known.distance_m
    GROUP BY best.from_node, there
)
FROM best
