WITH lags AS (
    SELECT robot_id, max(ts) OVER (ORDER BY received_ts, msg_id) - ts AS lag_ms,
           ts < max(ts) OVER (PARTITION BY robot_id ORDER BY received_ts, msg_id) AS out_of_order
    FROM telemetry
    WHERE ts IS NOT NULL
)
SELECT robot_id, count(*) AS n_rows, count(*) FILTER (out_of_order) AS n_out_of_order,
       count(*) FILTER (lag_ms > 20000) AS n_lag_20s, count(*) FILTER (lag_ms > 30000) AS n_lag_30s,
       max(lag_ms) / 1000 AS max_lag_s
FROM lags
GROUP BY robot_id
