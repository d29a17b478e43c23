SELECT robot_id, run_id, goal_node,
       CASE
           WHEN nullif(goal_node, '') = repair_node THEN 'in riparazione (preventiva)'
           WHEN nullif(goal_node, '') = reserve_node THEN 'di riserva (rientrato)'
           WHEN health_anomaly THEN 'in avaria'
           WHEN nullif(goal_node, '') IS NULL
               AND list_contains([entry.robot_id FOR entry IN fleet], robot_id)
               AND NOT coalesce(list_contains([task.robot_id FOR task IN tasks], robot_id), false)
               THEN 'di riserva'
           ELSE 'in servizio'
       END AS status
FROM {{fleet_snapshot}} LEFT JOIN experiments USING (run_id)
WHERE regexp_full_match(robot_id, 'R[0-9]+')
