-- Each placeable message's session, and the last run named in that session so far.
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY robot_id ORDER BY ts, msg_id) > 90000 AS after_gap
    FROM telemetry
    WHERE robot_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY robot_id ORDER BY ts, msg_id) AS session
    FROM gaps
)
SELECT msg_id, session,
       last_value(run_id IGNORE NULLS)
           OVER (PARTITION BY robot_id, session ORDER BY ts, msg_id) AS known_run
FROM numbered
