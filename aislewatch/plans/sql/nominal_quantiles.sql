SELECT robot_id, channel, count(*) AS n_values,
       quantile_cont(value, 0.005) AS q_low, quantile_cont(value, 0.995) AS q_high
FROM {{nominal_readings}}
WHERE robot_id IS NOT NULL
GROUP BY ALL
