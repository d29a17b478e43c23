SELECT robot_id, count(*) AS n_msgs, avg(motor_temp) FILTER (isfinite(motor_temp)) AS avg_temp
FROM telemetry
GROUP BY robot_id
