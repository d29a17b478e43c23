WITH states AS (
    SELECT msg_id, received_ts,
           integers['ts'] AS ts, texts['robot_id'] AS robot_id, texts['run_id'] AS run_id,
           numbers['x'] AS x, numbers['y'] AS y, numbers['theta'] AS theta,
           numbers['v_lin'] AS v_lin, numbers['v_ang'] AS v_ang,
           numbers['battery_pct'] AS battery_pct, numbers['motor_current'] AS motor_current,
           numbers['motor_temp'] AS motor_temp, numbers['min_obstacle_dist'] AS min_obstacle_dist,
           texts['task_state'] AS task_state, texts['current_edge'] AS current_edge,
           texts['goal_node'] AS goal_node, booleans['health_anomaly'] AS health_anomaly
    FROM {{payload_fields}}
    WHERE topic = 'fleet_state' AND texts['robot_id'] <> ''
), newest AS (
    FROM states
    QUALIFY row_number() OVER (PARTITION BY robot_id ORDER BY received_ts DESC, msg_id DESC) = 1
)
FROM newest ANTI JOIN (FROM operator_actions WHERE command = 'decommission') USING (run_id, robot_id)
WHERE received_ts >= (SELECT max(received_ts) FROM states) - 15000
