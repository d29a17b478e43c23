WITH newest AS (
    FROM {{health_fanout_stream}}
    WHERE ts IS NOT NULL AND robot_id <> ''
    QUALIFY row_number() OVER (PARTITION BY robot_id ORDER BY ts DESC, msg_id DESC) = 1
)
FROM newest ANTI JOIN (FROM operator_actions WHERE command = 'decommission') USING (run_id, robot_id)
WHERE ts >= (SELECT max(ts) FROM telemetry) - 15000
