WITH checked AS (
    SELECT *,
           list_filter(
               ['ts', 'robot_id', 'x', 'y', 'theta', 'v_lin', 'v_ang', 'cmd_v_lin', 'cmd_v_ang',
                'battery_pct', 'motor_current', 'motor_temp', 'task_state', 'current_edge',
                'goal_node'],
               lambda name: NOT coalesce(CASE
                   WHEN name = 'ts' THEN kinds[name] LIKE '%BIGINT'
                   WHEN name IN ('robot_id', 'task_state') THEN kinds[name] = 'VARCHAR'
                   WHEN name IN ('current_edge', 'goal_node') THEN kinds[name] IN ('VARCHAR', 'NULL')
                   ELSE kinds[name] LIKE '%BIGINT' OR kinds[name] = 'DOUBLE'
               END, false)
           )[1] AS failed
    FROM {{payload_fields}}
    WHERE topic = 'telemetry'
)
SELECT msg_id,
       CASE
           WHEN NOT is_object THEN 'not_object'
           WHEN failed IS NOT NULL THEN if(kinds[failed] IS NULL, 'missing_field', 'wrong_type')
           WHEN texts['task_state'] IN ('idle', 'moving', 'blocked', 'charging') THEN 'valid'
           ELSE 'bad_state'
       END AS verdict,
       CASE WHEN verdict = 'bad_state' THEN 'task_state' WHEN is_object THEN failed END AS bad_field
FROM checked
