SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, msg_id DESC)::INT AS recency,
       msg_id, robot_id, battery_pct, ts
FROM telemetry
WHERE isfinite(battery_pct) AND battery_pct < 20
QUALIFY recency <= 50
