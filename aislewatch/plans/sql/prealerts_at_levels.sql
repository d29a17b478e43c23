-- Expects `levels`, shaped like channel_levels.
WITH readings AS (
    SELECT *, value * direction > (hard_limit + soft_margin) * direction AS crosses
    FROM {{channel_readings}} JOIN levels USING (channel) JOIN {{robot_sessions}} USING (msg_id)
), counted AS (
    SELECT *,
           count(*) FILTER (crosses) OVER (PARTITION BY robot_id, channel ORDER BY ts, msg_id)
           - count(*) FILTER (crosses) OVER (
               PARTITION BY robot_id, channel ORDER BY ts
               RANGE BETWEEN UNBOUNDED PRECEDING AND 60001 PRECEDING
           ) AS n
    FROM readings
), episodes AS (
    SELECT *,
           count(*) FILTER (n = 0) OVER (PARTITION BY robot_id, channel ORDER BY ts, msg_id) AS episode
    FROM counted
)
SELECT msg_id, ts, robot_id, known_run AS run_id, channel, value AS current_value,
       hard_limit AS critical_threshold, 60::DOUBLE AS lead_time_s, n::INT AS n_crossings
FROM episodes
WHERE n >= 3
QUALIFY row_number() OVER (PARTITION BY robot_id, channel, session, episode ORDER BY ts, msg_id) = 1
