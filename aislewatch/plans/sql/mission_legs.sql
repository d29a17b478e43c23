WITH known AS (
    FROM graph_nodes WHERE isfinite(x) AND isfinite(y)
), goals AS (
    SELECT run_id, robot_id, start_node, unnest(goal_sequence) AS to_node,
           (generate_subscripts(goal_sequence, 1) - 1)::INT AS goal_pos
    FROM {{fleet_members}} JOIN {{first_tasks}} USING (run_id, robot_id)
    WHERE start_node IN (SELECT node_id FROM known)
), legs AS (
    SELECT *,
           lag(to_node, 1, start_node) OVER (PARTITION BY run_id, robot_id ORDER BY goal_pos) AS from_node
    FROM goals
    WHERE to_node IN (SELECT node_id FROM known)
)
SELECT run_id, robot_id, goal_pos, from_node, to_node,
       sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance_m,
       greatest(60, distance_m / 0.15 + 20) AS timeout_s
FROM legs JOIN known a ON a.node_id = from_node JOIN known b ON b.node_id = to_node
