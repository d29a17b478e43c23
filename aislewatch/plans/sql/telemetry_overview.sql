WITH busiest AS (
    SELECT robot_id, count(*) AS n
    FROM telemetry
    WHERE robot_id IS NOT NULL
    GROUP BY robot_id
    ORDER BY n DESC, robot_id
    LIMIT 1
)
SELECT count(*) AS n_msgs, count(DISTINCT robot_id) AS n_robots,
       avg(motor_current) FILTER (isfinite(motor_current)) AS avg_current,
       (SELECT robot_id FROM busiest) AS busiest_robot, (SELECT n FROM busiest) AS busiest_msgs
FROM telemetry
