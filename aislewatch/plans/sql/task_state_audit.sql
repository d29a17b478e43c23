WITH marked AS (
    SELECT *,
           row_number() OVER in_order = 1
           OR (isfinite(v_lin) AND abs(v_lin) > 0.02)
           OR (isfinite(v_ang) AND abs(v_ang) > 0.02)
           OR (goal_node IS NOT NULL AND goal_node IS DISTINCT FROM lag(goal_node) OVER in_order)
               AS sets_clock
    FROM telemetry
    WHERE ts IS NOT NULL AND robot_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY robot_id ORDER BY ts, msg_id)
), clocked AS (
    SELECT *, max(ts) FILTER (sets_clock) OVER (PARTITION BY robot_id ORDER BY ts, msg_id) AS clock
    FROM marked
), derived AS (
    SELECT *,
           CASE
               WHEN goal_node IS NOT NULL THEN if(ts - clock > 5000, 'blocked', 'moving')
               WHEN EXISTS (
                   FROM graph_nodes n
                   WHERE kind = 'charging' AND sqrt((n.x - t.x) ** 2 + (n.y - t.y) ** 2) < 0.5
               ) THEN 'charging'
               ELSE 'idle'
           END AS derived_state
    FROM clocked t
)
SELECT msg_id, robot_id, derived_state, coalesce(task_state = derived_state, false) AS agrees
FROM derived
