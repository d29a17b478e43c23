WITH RECURSIVE placed AS (
    SELECT msg_id, ts, robot_id, session, known_run, task_state, dist_to_goal AS dist,
           goal_node IS DISTINCT FROM
               lag(goal_node) OVER (PARTITION BY robot_id, session ORDER BY ts, msg_id) AS new_goal
    FROM telemetry JOIN {{dist_to_goal}} USING (msg_id) JOIN {{robot_sessions}} USING (msg_id)
    WHERE dist_to_goal IS NOT NULL
), trips AS (
    SELECT *, count(*) FILTER (new_goal) OVER (PARTITION BY robot_id ORDER BY ts, msg_id) AS trip
    FROM placed
), linked AS MATERIALIZED (
    SELECT *,
           (min({'ts': ts, 'id': msg_id}) OVER (
               PARTITION BY robot_id, trip ORDER BY ts
               RANGE BETWEEN 10000 FOLLOWING AND UNBOUNDED FOLLOWING
           )).id AS next_check
    FROM trips
), walk AS (
    SELECT *, NULL::BIGINT AS baseline_ts, NULL::DOUBLE AS baseline_dist FROM linked WHERE new_goal
    UNION ALL
    SELECT linked.*, walk.ts, walk.dist FROM walk JOIN linked ON linked.msg_id = walk.next_check
), checks AS (
    SELECT *, coalesce(task_state = 'moving' AND baseline_dist - dist < 0.5, false) AS stalled
    FROM walk
    WHERE NOT new_goal
), numbered AS (
    SELECT *, count(*) FILTER (NOT stalled) OVER (PARTITION BY robot_id ORDER BY ts) AS stall
    FROM checks
), stalls AS (
    SELECT *, min(baseline_ts) OVER so_far AS began, min(dist) OVER so_far AS min_dist,
           max(dist) OVER so_far AS max_dist, count(*) OVER so_far AS n_msgs
    FROM numbered
    WHERE stalled
    WINDOW so_far AS (PARTITION BY robot_id, session, stall ORDER BY ts)
)
SELECT msg_id, robot_id, known_run AS run_id, epoch_ms(began) AS window_start,
       epoch_ms(ts) AS window_end, min_dist, max_dist, (ts - began) / 1000 AS stall_duration_s, n_msgs
FROM stalls
WHERE ts - began >= 60000
QUALIFY row_number() OVER (PARTITION BY robot_id, session, stall ORDER BY ts) = 1
