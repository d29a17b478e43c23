SELECT run_id, task.robot_id, task.goal_sequence
FROM (SELECT run_id, unnest(tasks) AS task, generate_subscripts(tasks, 1) AS list_pos FROM experiments)
WHERE task.robot_id IS NOT NULL
QUALIFY list_pos = min(list_pos) OVER (PARTITION BY run_id, task.robot_id)
