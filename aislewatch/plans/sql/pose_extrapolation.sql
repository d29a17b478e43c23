WITH timed AS (
    SELECT msg_id, robot_id,
           if(isfinite(COLUMNS(['x', 'y', 'theta', 'v_lin', 'v_ang'])),
              COLUMNS(['x', 'y', 'theta', 'v_lin', 'v_ang']), NULL),
           least(3, (coalesce(
               lead(ts) OVER (PARTITION BY robot_id ORDER BY ts, msg_id),
               (SELECT max(ts) FROM telemetry)
           ) - ts) / 1000) AS dt_s
    FROM telemetry
    WHERE ts IS NOT NULL AND robot_id IS NOT NULL
), estimated AS (
    SELECT *, x + v_lin * cos(theta) * dt_s AS est_x, y + v_lin * sin(theta) * dt_s AS est_y,
           theta + coalesce(v_ang, 0) * dt_s AS est_theta
    FROM timed
)
SELECT msg_id, robot_id, dt_s, if(abs(COLUMNS('^est_')) < 1e-9, 0, COLUMNS('^est_'))
FROM estimated
