SELECT request_id, run_id, robot_id, fault_type, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_rows
FROM fault_requests r JOIN experiments e USING (run_id) JOIN telemetry USING (run_id, robot_id)
WHERE fault_type IN ('deriva_termica', 'spike_corrente', 'batteria_collasso', 'sensore_bloccato',
                     'preavviso_intermittente')
  AND (ts - e.start_ts) / 1000 - coalesce(start_time_s, 0) BETWEEN 0 AND coalesce(r.duration_s, 60)
GROUP BY ALL
