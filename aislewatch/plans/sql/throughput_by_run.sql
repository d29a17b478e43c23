SELECT run_id, run_kind, num_robots, n_msgs, num_robots * hz AS target_msgs_s,
       if(duration_s > 0, n_msgs / duration_s, 0) AS achieved_msgs_s,
       if(target_msgs_s = 0, 0, achieved_msgs_s / target_msgs_s) AS ratio, ratio < 0.8 AS overloaded
FROM experiments JOIN (SELECT run_id, count(*) AS n_msgs FROM telemetry GROUP BY ALL) USING (run_id)
