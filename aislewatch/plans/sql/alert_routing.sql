SELECT msg_id,
       unnest(CASE
           WHEN type = 'salute' AND len(threshold_reasons) > 0 THEN ['freeze']
           WHEN type = 'previsione' THEN ['repair', 'dashboard']
           WHEN type IN ('deadlock', 'livelock') THEN ['dashboard']
       END) AS route,
       type, robot_id, run_id
FROM anomalies
