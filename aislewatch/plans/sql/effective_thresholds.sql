WITH stated AS (
    SELECT *,
           list_transform(
               ['motor_temp_threshold_c', 'motor_current_threshold_a', 'battery_low_threshold_pct'],
               lambda name: CASE
                   WHEN json_type(document -> name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       AND isfinite(try_cast(document -> name AS DOUBLE))
                   THEN try_cast(document -> name AS DOUBLE)
               END
           ) AS limits
    FROM {{config_documents}}
    WHERE kind = 'thresholds'
)
SELECT file_id, coalesce(limits[1], 55) AS motor_temp_threshold_c,
       coalesce(limits[2], 2.5) AS motor_current_threshold_a,
       coalesce(limits[3], 20) AS battery_low_threshold_pct,
       document IS NOT NULL AS is_adaptive,
       row_number() OVER (ORDER BY saved_at DESC, file_id DESC) = 1 AS in_force
FROM stated
