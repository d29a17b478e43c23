WITH false_alarms AS (
    SELECT unnest(list_distinct(threshold_reasons)) AS channel
    FROM anomalies a
    ANTI JOIN injected_faults f ON f.robot_id = a.robot_id AND a.ts BETWEEN start_ts AND end_ts
    WHERE type = 'salute'
), candidates AS (
    SELECT channel,
           if(channel = 'battery_pct', quantile_cont(value, 0.005), quantile_cont(value, 0.995))
               AS candidate
    FROM {{nominal_readings}}
    GROUP BY channel
)
SELECT channel, coalesce(n, 0) AS false_positives, hard_limit AS old_threshold, candidate,
       CASE
           WHEN false_positives < 3 THEN 'too_few'
           WHEN candidate IS NULL THEN 'no_data'
           WHEN candidate * direction > hard_limit * direction THEN 'relaxed'
           ELSE 'not_looser'
       END AS decision,
       if(decision = 'relaxed', round(candidate, 2), hard_limit) AS new_threshold
FROM {{channel_levels}}
LEFT JOIN (SELECT channel, count(*) AS n FROM false_alarms GROUP BY channel) USING (channel)
LEFT JOIN candidates USING (channel)
