SELECT f.run_id, f.robot_id, fault_type, start_ts, end_ts,
       arg_min(msg_id, (received_ts, msg_id)) AS alert_msg_id,
       min(received_ts - start_ts) / 1000 AS latency_s
FROM injected_faults f
LEFT JOIN anomalies a
    ON type = 'salute' AND a.run_id IS NOT DISTINCT FROM f.run_id AND a.robot_id = f.robot_id
    AND ts >= start_ts AND received_ts <= end_ts + 20000
WHERE f.robot_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
  AND EXISTS (FROM anomalies seen WHERE seen.run_id IS NOT DISTINCT FROM f.run_id)
GROUP BY ALL
