SELECT edge_id, epoch_ms(floor(ts / 5000)::BIGINT * 5000) AS window_start, capacity,
       count(DISTINCT robot_id) AS n_robots, capacity = 1 AS single_lane
FROM telemetry JOIN graph_edges ON current_edge = edge_id
WHERE ts IS NOT NULL AND robot_id IS NOT NULL
GROUP BY ALL
HAVING n_robots > capacity
