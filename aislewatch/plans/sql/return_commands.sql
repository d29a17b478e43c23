SELECT action_id, action_ts, run_id, robot_id, reserve_node AS target_node
FROM operator_actions JOIN experiments USING (run_id)
WHERE command = 'return_to_service' AND regexp_full_match(robot_id, 'R[0-9]+')
  AND reserve_node IS NOT NULL
