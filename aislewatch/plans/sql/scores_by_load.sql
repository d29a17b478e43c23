SELECT num_robots, count(DISTINCT run_id) AS n_runs,
       count(*) FILTER (detected AND has_fault) AS tp,
       count(*) FILTER (detected AND NOT has_fault) AS fp,
       count(*) FILTER (NOT detected AND has_fault) AS fn,
       count(*) FILTER (NOT detected AND NOT has_fault) AS tn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM {{detection_per_robot}} JOIN experiments USING (run_id)
WHERE run_kind = 'load'
GROUP BY num_robots
