SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY received_ts DESC, msg_id DESC)::INT AS recency,
       msg_id, received_ts, payload
FROM topic_messages
WHERE topic IN ('telemetry', 'anomalies', 'injected_faults', 'fleet_state') AND payload IS NOT NULL
QUALIFY recency <= 50
