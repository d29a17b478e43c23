SELECT msg_id, 'salute' AS type, ts, robot_id, run_id,
       list_filter([
           CASE WHEN isfinite(motor_temp) AND motor_temp > 55 THEN 'motor_temp' END,
           CASE WHEN isfinite(motor_current) AND motor_current > 2.5 THEN 'motor_current' END,
           CASE WHEN isfinite(battery_pct) AND battery_pct < 20 THEN 'battery_pct' END
       ], lambda reason: reason IS NOT NULL) AS threshold_reasons,
       motor_temp, motor_current, battery_pct
FROM telemetry
WHERE len(threshold_reasons) > 0
