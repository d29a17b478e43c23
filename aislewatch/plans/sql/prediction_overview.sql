WITH totals AS (
    SELECT channel, count(*) AS n_predictions, count(DISTINCT robot_id) AS n_robots,
           avg(current_value) FILTER (isfinite(current_value)) AS avg_value,
           count(*) FILTER (isfinite(lead_time_s) AND lead_time_s < 300) AS n_urgent,
           min({'lead': lead_time_s, 'robot': robot_id, 'channel': channel})
               FILTER (isfinite(lead_time_s)) AS urgent
    FROM predictions
    GROUP BY ROLLUP (channel)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (urgent), urgent.lead AS min_lead_time_s, urgent.robot AS urgent_robot,
       urgent.channel AS urgent_channel
FROM totals
