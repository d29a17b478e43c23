SELECT robot_id, n_faults, n_faults * count(msg_id) AS n_pairs,
       avg(motor_temp) FILTER (isfinite(motor_temp)) AS avg_temp
FROM (SELECT robot_id, count(*) AS n_faults FROM injected_faults GROUP BY robot_id)
LEFT JOIN telemetry USING (robot_id)
WHERE robot_id IS NOT NULL
GROUP BY robot_id, n_faults
