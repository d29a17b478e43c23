WITH readings AS (
    SELECT *, msg_id IN (SELECT msg_id FROM {{rows_in_fault_window}}) AS in_fault,
           value * direction > old_threshold * direction AS breaks_old,
           value * direction > new_threshold * direction AS breaks_new
    FROM {{threshold_calibration_job}}
    JOIN {{channel_levels}} USING (channel)
    LEFT JOIN {{channel_readings}} USING (channel)
)
SELECT channel, old_threshold, new_threshold,
       count(*) FILTER (breaks_old AND NOT in_fault) AS false_before,
       count(*) FILTER (breaks_new AND NOT in_fault) AS false_after,
       count(*) FILTER (breaks_old AND in_fault) AS true_before,
       count(*) FILTER (breaks_new AND in_fault) AS true_after
FROM readings
GROUP BY ALL
