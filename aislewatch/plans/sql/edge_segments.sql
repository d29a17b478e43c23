SELECT e.*, a.x AS x0, a.y AS y0, b.x - a.x AS dx, b.y - a.y AS dy,
       isfinite(length_m) AND length_m >= 0 AS is_lane
FROM graph_edges e
JOIN graph_nodes a ON a.node_id = e.from_node
JOIN graph_nodes b ON b.node_id = e.to_node
