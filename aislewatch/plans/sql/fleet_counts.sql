SELECT run_id,
       count(DISTINCT robot_id) FILTER (regexp_full_match(robot_id, 'R[0-9]+')) AS n_real,
       count(DISTINCT robot_id) FILTER (NOT regexp_full_match(robot_id, 'R[0-9]+')) AS n_synthetic,
       count(DISTINCT robot_id) FILTER (ts >= (SELECT max(ts) FROM telemetry) - 15000) AS n_live
FROM telemetry
WHERE robot_id <> ''
GROUP BY run_id
