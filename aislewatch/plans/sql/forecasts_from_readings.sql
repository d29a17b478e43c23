-- Expects `readings`: the channel_readings that each forecast may use, with its instant as `now`.
WITH means AS (
    SELECT run_id, robot_id, channel, now, floor(ts / 5000)::BIGINT * 5000 AS bucket_ts,
           avg(value) AS value
    FROM readings
    WHERE robot_id IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, first(bucket_ts) OVER in_order AS first_ts,
           coalesce(lead(bucket_ts) OVER in_order - bucket_ts, 5000) AS span,
           coalesce(lead(value) OVER in_order - value, 0) AS rise
    FROM means
    WINDOW in_order AS (PARTITION BY run_id, robot_id, channel, now ORDER BY bucket_ts)
), points AS (
    SELECT *, (bucket_ts + step - first_ts) / 1000 AS t, value + rise * step / span AS level
    FROM (SELECT *, unnest(range(0, span, 5000)) AS step FROM gaps)
), fitted AS (
    SELECT run_id, robot_id, channel, now, first_ts, count(*) AS n_points,
           regr_slope(level, t) AS slope, regr_intercept(level, t) AS intercept,
           arg_max(level, t) AS current_value,
           (arg_max(level, t) - arg_min(level, t)) / nullif(max(t) / 60, 0) AS slope_per_min
    FROM points
    GROUP BY ALL
), crossing AS MATERIALIZED (
    SELECT *, (critical_level - intercept) / nullif(slope, 0) AS crossing_s
    FROM fitted JOIN {{channel_levels}} USING (channel)
    WHERE n_points >= 12 AND slope_per_min * direction >= min_slope * direction
      AND slope * direction > 0 AND crossing_s BETWEEN 0 AND 1800
)
SELECT robot_id, run_id, channel, now AS predicted_at_ts, current_value, slope_per_min,
       critical_level AS critical_threshold,
       first_ts + floor(crossing_s * 1000)::BIGINT AS predicted_crossing_ts,
       (predicted_crossing_ts - now) / 1000 AS lead_time_s,
       'regressione lineare (OLS)' AS model, n_points
FROM crossing
