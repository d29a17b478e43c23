SELECT robot_id, count(*) AS n_alerts, rank() OVER (ORDER BY count(*) DESC) AS alert_rank
FROM anomalies
WHERE type = 'salute' AND list_contains(threshold_reasons, 'motor_temp')
GROUP BY robot_id
