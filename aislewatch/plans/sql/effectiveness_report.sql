WITH warnings AS MATERIALIZED {{prealerts}},
units AS (
    SELECT DISTINCT run_id, robot_id FROM telemetry WHERE run_id IS NOT NULL AND robot_id IS NOT NULL
), onsets AS (
    SELECT run_id, robot_id, true AS has_fault, min(start_ts) AS onset FROM injected_faults GROUP BY ALL
), flags AS (
    SELECT 'detection' AS stage, run_id, robot_id, true AS flagged FROM {{health_alerts}}
    UNION
    SELECT 'live_prediction', run_id, robot_id, true FROM warnings
), counts AS (
    SELECT stage,
           count(robot_id) FILTER (flagged AND has_fault) AS tp,
           count(robot_id) FILTER (flagged AND has_fault IS NULL) AS fp,
           count(robot_id) FILTER (flagged IS NULL AND has_fault) AS fn,
           count(robot_id) FILTER (flagged IS NULL AND has_fault IS NULL) AS tn
    FROM (VALUES ('detection'), ('live_prediction')) AS stages(stage)
    LEFT JOIN units ON true
    LEFT JOIN onsets USING (run_id, robot_id)
    LEFT JOIN flags USING (stage, run_id, robot_id)
    GROUP BY stage
), latencies AS (
    SELECT min(ts - onset) / 1000 AS latency_s
    FROM units JOIN onsets USING (run_id, robot_id) JOIN warnings USING (run_id, robot_id)
    WHERE ts >= onset
    GROUP BY run_id, robot_id
)
SELECT stage, unnest(['tp', 'fp', 'fn', 'tn', 'precision', 'recall', 'f1']) AS metric,
       unnest([tp, fp, fn, tn, tp / nullif(tp + fp, 0), tp / nullif(tp + fn, 0),
               2 * nullif(tp, 0) / nullif(2 * tp + fp + fn, 0)]) AS value
FROM counts
UNION ALL
SELECT 'live_prediction', 'avg_latency_s', avg(latency_s) FROM latencies
UNION ALL
SELECT 'prediction', unnest(['scenarios', 'missing', 'mae_lead_time_s']),
       unnest([count(*), count(*) - count(error_s), avg(abs(error_s))])
FROM {{lead_time_error}}
UNION ALL
SELECT 'tag', unnest(['total', 'correct', 'accuracy']),
       unnest([count(*), count(*) FILTER (correct), avg(correct::INT)])
FROM {{answer_match}}
