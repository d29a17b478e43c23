WITH RECURSIVE linked AS MATERIALIZED (
    SELECT msg_id, topic, received_ts, json_valid(payload) AS is_whole,
           row_number() OVER (PARTITION BY topic ORDER BY received_ts, msg_id) = 1 AS is_first,
           (min({'ts': received_ts, 'id': msg_id}) OVER (
               PARTITION BY topic ORDER BY received_ts
               RANGE BETWEEN 200 FOLLOWING AND UNBOUNDED FOLLOWING
           )).id AS next_slot
    FROM topic_messages
    WHERE topic IN ('telemetry', 'anomalies', 'injected_faults', 'fleet_state')
      AND payload IS NOT NULL
), slots AS (
    FROM linked WHERE is_first
    UNION ALL
    SELECT linked.* FROM slots JOIN linked ON linked.msg_id = slots.next_slot
)
SELECT msg_id, topic, received_ts FROM slots WHERE is_whole
