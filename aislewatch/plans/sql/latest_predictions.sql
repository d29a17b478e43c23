SELECT robot_id, channel, current_value, critical_threshold, lead_time_s, predicted_crossing_ts,
       predicted_at_ts, model
FROM predictions
WHERE run_id IS NULL
   OR run_id = (SELECT run_id FROM predictions ORDER BY predicted_at_ts DESC, run_id NULLS LAST LIMIT 1)
QUALIFY row_number() OVER (
    PARTITION BY robot_id, channel
    ORDER BY predicted_at_ts DESC, lead_time_s, predicted_crossing_ts, current_value,
             critical_threshold, model
) = 1
