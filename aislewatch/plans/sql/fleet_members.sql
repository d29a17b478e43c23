SELECT run_id, entry.robot_id, entry.start_node, list_pos
FROM (SELECT run_id, unnest(fleet) AS entry, generate_subscripts(fleet, 1) AS list_pos FROM experiments)
WHERE entry.robot_id IS NOT NULL
QUALIFY list_pos = min(list_pos) OVER (PARTITION BY run_id, entry.robot_id)
