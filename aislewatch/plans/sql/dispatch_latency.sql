SELECT p.msg_id, channel, p.run_id, p.robot_id, min(t.ts) AS dispatch_ts,
       min(t.ts - p.ts) / 1000 AS latency_s
FROM {{prealerts}} p
JOIN experiments e ON e.run_id = p.run_id AND repair_node IS NOT NULL
LEFT JOIN telemetry t
    ON t.run_id = p.run_id AND t.robot_id = p.robot_id AND goal_node = repair_node
    AND t.ts BETWEEN p.ts AND p.ts + 20000
WHERE regexp_full_match(p.robot_id, 'R[0-9]+')
GROUP BY ALL
