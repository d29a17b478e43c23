-- Three rows per message; a reading that isn't finite is null.
SELECT msg_id, ts, robot_id, run_id, channel, CASE WHEN isfinite(reading) THEN reading END AS value
FROM (
    SELECT *, unnest(['motor_temp', 'motor_current', 'battery_pct']) AS channel,
           unnest([motor_temp, motor_current, battery_pct]) AS reading
    FROM telemetry
)
