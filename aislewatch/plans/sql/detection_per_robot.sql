SELECT run_id, robot_id,
       EXISTS (FROM injected_faults f WHERE f.run_id = u.run_id AND f.robot_id = u.robot_id)
           AS has_fault,
       EXISTS (
           FROM anomalies a WHERE a.run_id = u.run_id AND a.robot_id = u.robot_id AND type = 'salute'
       ) AS detected,
       EXISTS (
           FROM anomalies a
           WHERE a.run_id = u.run_id AND a.robot_id = u.robot_id AND type = 'previsione'
       ) AS warned
FROM {{fleet_members}} u
WHERE run_id IN (SELECT run_id FROM anomalies)
