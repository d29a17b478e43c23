WITH live AS (
    SELECT robot_id, channel, 'live' AS origin, current_value, critical_threshold, lead_time_s
    FROM anomalies
    WHERE type = 'previsione' AND robot_id IS NOT NULL AND channel IS NOT NULL
      AND received_ts >= (SELECT max(received_ts) FROM anomalies) - 120000
    QUALIFY row_number() OVER (PARTITION BY robot_id, channel ORDER BY received_ts DESC, msg_id DESC) = 1
), offline AS (
    SELECT robot_id, channel, 'offline', current_value, critical_threshold, lead_time_s
    FROM {{latest_predictions}} ANTI JOIN live USING (robot_id, channel)
), merged AS (
    SELECT * REPLACE (if(isfinite(lead_time_s), lead_time_s, NULL) AS lead_time_s)
    FROM (FROM live UNION ALL FROM offline)
)
SELECT *,
       CASE
           WHEN lead_time_s < 300 THEN 'high'
           WHEN lead_time_s < 900 THEN 'mid'
           WHEN lead_time_s >= 900 THEN 'low'
       END AS risk,
       CASE
           WHEN lead_time_s IS NULL THEN '-'
           WHEN lead_time_s < 60 THEN floor(lead_time_s + 0.5)::BIGINT || 's'
           WHEN lead_time_s < 3600 THEN floor(lead_time_s / 60 + 0.5)::BIGINT || 'min'
           ELSE printf('%.1fh', floor(lead_time_s / 360 + 0.5) / 10)
       END AS lead_label,
       row_number() OVER (ORDER BY lead_time_s NULLS LAST, robot_id, channel) AS board_rank
FROM merged
