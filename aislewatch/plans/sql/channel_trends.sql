WITH points AS (
    SELECT *, (bucket_ts - min(bucket_ts) OVER (PARTITION BY run_id, robot_id, channel)) / 1000 AS t
    FROM {{resample_5s}}
), fitted AS (
    SELECT run_id, robot_id, channel, count(*) AS n_points,
           regr_slope(value, t) AS slope_per_s, regr_intercept(value, t) AS intercept,
           (arg_max(value, t) - arg_min(value, t)) / (max(t) / 60) AS endpoint_slope_per_min
    FROM points
    GROUP BY ALL
    HAVING n_points >= 12
)
SELECT run_id, robot_id, channel, n_points,
       if(abs(COLUMNS('slope|intercept')) < 1e-9, 0, COLUMNS('slope|intercept'))
FROM fitted
