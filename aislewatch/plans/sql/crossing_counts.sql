WITH crossed AS (
    SELECT msg_id, robot_id, ts, channel
    FROM {{channel_readings}} JOIN {{channel_levels}} USING (channel)
    WHERE value * direction > (hard_limit + soft_margin) * direction
)
SELECT t.msg_id, t.robot_id, t.ts,
       count(*) FILTER (channel = 'motor_temp') AS n_temp,
       count(*) FILTER (channel = 'motor_current') AS n_current,
       count(*) FILTER (channel = 'battery_pct') AS n_battery
FROM telemetry t
LEFT JOIN crossed c
    ON c.robot_id = t.robot_id AND c.ts >= t.ts - 60000 AND (c.ts, c.msg_id) <= (t.ts, t.msg_id)
WHERE t.robot_id IS NOT NULL AND t.ts IS NOT NULL
GROUP BY ALL
