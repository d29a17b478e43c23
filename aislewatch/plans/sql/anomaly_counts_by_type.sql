SELECT type, count(*) AS n_alerts, count(DISTINCT robot_id) AS n_robots,
       count(*) FILTER (list_contains(threshold_reasons, 'motor_temp')) AS n_motor_temp,
       count(*) FILTER (list_contains(threshold_reasons, 'motor_current')) AS n_motor_current
FROM anomalies
GROUP BY type
