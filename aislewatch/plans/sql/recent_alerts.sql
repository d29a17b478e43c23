SELECT row_number() OVER (ORDER BY received_ts DESC, msg_id DESC)::INT AS recency,
       msg_id, received_ts, type, robot_id, current_edge, robots, channel
FROM anomalies
WHERE type IN ('deadlock', 'livelock', 'previsione')
QUALIFY recency <= 15
