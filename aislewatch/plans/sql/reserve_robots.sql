SELECT run_id, robot_id, start_node,
       row_number() OVER (PARTITION BY run_id ORDER BY list_pos)::INT AS reserve_rank
FROM {{fleet_members}} ANTI JOIN {{first_tasks}} USING (run_id, robot_id)
WHERE run_id IN (SELECT run_id FROM experiments WHERE run_kind = 'fleet')
