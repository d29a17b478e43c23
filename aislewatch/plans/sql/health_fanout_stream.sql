SELECT * EXCLUDE (received_ts, cmd_v_lin, cmd_v_ang),
       msg_id IN (SELECT msg_id FROM {{health_alerts}}) AS health_anomaly
FROM telemetry
