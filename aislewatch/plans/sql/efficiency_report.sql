SELECT 'throughput' AS stage, unnest(['breaking_point_msgs_s', 'max_achieved_msgs_s']) AS metric,
       unnest([min(target_msgs_s) FILTER (overloaded), max(achieved_msgs_s)]) AS value
FROM {{throughput_by_run}}
WHERE run_kind = 'load'
UNION ALL
SELECT 'latency', unnest(['trials', 'successful', 'avg_latency_s', 'max_latency_s']),
       unnest([count(*), count(latency_s), avg(latency_s), max(latency_s)])
FROM {{onset_alert_latency}}
UNION ALL
SELECT 'scalability',
       unnest(['levels', 'max_robot_count', 'precision_at_max_load', 'recall_at_max_load']),
       unnest([count(*), max(num_robots), first("precision" ORDER BY num_robots DESC),
               first(recall ORDER BY num_robots DESC)])
FROM {{scores_by_load}}
UNION ALL
SELECT 'dispatch', unnest(['trials', 'successful', 'avg_latency_s']),
       unnest([count(*), count(latency_s), avg(latency_s)])
FROM {{dispatch_latency}}
