SELECT msg_id, t.robot_id, ts, list_sort(list_distinct(list(fault_type))) AS fault_types
FROM telemetry t
JOIN injected_faults f ON f.robot_id = t.robot_id AND ts BETWEEN start_ts AND end_ts
GROUP BY ALL
