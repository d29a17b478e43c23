SELECT msg_id, received_ts,
       integers['ts'] AS ts, texts['robot_id'] AS robot_id, texts['run_id'] AS run_id,
       numbers['x'] AS x, numbers['y'] AS y, numbers['theta'] AS theta,
       numbers['v_lin'] AS v_lin, numbers['v_ang'] AS v_ang,
       numbers['cmd_v_lin'] AS cmd_v_lin, numbers['cmd_v_ang'] AS cmd_v_ang,
       numbers['battery_pct'] AS battery_pct, numbers['motor_current'] AS motor_current,
       numbers['motor_temp'] AS motor_temp, numbers['min_obstacle_dist'] AS min_obstacle_dist,
       texts['task_state'] AS task_state, texts['current_edge'] AS current_edge,
       texts['goal_node'] AS goal_node, epoch_ms(integers['ts']) AS event_time
FROM {{payload_fields}}
WHERE topic = 'telemetry'
