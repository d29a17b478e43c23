WITH critical AS (
    FROM {{channel_readings}} JOIN {{channel_levels}} USING (channel)
    WHERE value * direction >= critical_level * direction
)
SELECT f.run_id, f.robot_id, f.channel, predicted_at_ts, lead_time_s AS predicted_lead_time_s,
       min(c.ts - predicted_at_ts) / 1000 AS actual_lead_time_s,
       lead_time_s - min(c.ts - predicted_at_ts) / 1000 AS error_s
FROM {{rolling_forecasts}} f
LEFT JOIN critical c
    ON c.run_id IS NOT DISTINCT FROM f.run_id AND c.robot_id = f.robot_id AND c.channel = f.channel
    AND c.ts > predicted_at_ts
GROUP BY f.run_id, f.robot_id, f.channel, predicted_at_ts, lead_time_s
