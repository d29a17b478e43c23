SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 20000) AS window_end, current_edge,
       list(DISTINCT robot_id ORDER BY robot_id) AS robots, min(run_id) AS run_id
FROM (
    SELECT *, floor(ts / 10000)::BIGINT * 10000 - unnest([0, 10000]) AS start_ms
    FROM telemetry
    WHERE task_state = 'blocked' AND ts IS NOT NULL AND robot_id IS NOT NULL
)
GROUP BY start_ms, current_edge
HAVING count(DISTINCT robot_id) >= 2
