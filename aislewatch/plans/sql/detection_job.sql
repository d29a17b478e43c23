WITH decoded AS MATERIALIZED {{ingest_telemetry}},
telemetry AS (FROM decoded),
levels AS (
    SELECT channel, direction, soft_margin,
           coalesce(CASE channel
               WHEN 'motor_temp' THEN motor_temp_threshold_c
               WHEN 'motor_current' THEN motor_current_threshold_a
               ELSE battery_low_threshold_pct
           END, hard_limit) AS hard_limit
    FROM {{channel_levels}} LEFT JOIN {{effective_thresholds}} ON in_force
)
SELECT 'salute' AS type, msg_id, robot_id, ts AS alert_ts,
       list(channel ORDER BY channel DESC) AS channels
FROM {{channel_readings}} JOIN levels USING (channel)
WHERE value * direction > hard_limit * direction
GROUP BY ALL
UNION ALL BY NAME
SELECT 'deadlock' AS type, epoch_ms(window_end) AS alert_ts, current_edge, robots
FROM {{deadlock_stream}}
UNION ALL BY NAME
SELECT 'livelock' AS type, msg_id, robot_id, epoch_ms(window_end) AS alert_ts
FROM {{livelock_stream}}
UNION ALL BY NAME
SELECT 'previsione' AS type, msg_id, robot_id, ts AS alert_ts, [channel] AS channels
FROM (WITH telemetry AS (FROM decoded WHERE received_ts - ts <= 30000) FROM {{prealerts_at_levels}})
