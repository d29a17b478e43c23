WITH active AS (
    FROM anomalies WHERE received_ts > (SELECT max(received_ts) FROM anomalies) - 8000
), marks AS (
    SELECT 'edge' AS subject_kind, current_edge AS subject_id, * FROM active WHERE type = 'deadlock'
    UNION ALL
    SELECT 'robot', unnest(robots), * FROM active WHERE type = 'deadlock'
    UNION ALL
    SELECT 'robot', robot_id, * FROM active WHERE type = 'livelock'
)
SELECT subject_kind, subject_id, type, msg_id, received_ts + 8000 AS expires_ts
FROM marks
WHERE subject_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subject_kind, subject_id ORDER BY received_ts DESC, msg_id DESC
) = 1
