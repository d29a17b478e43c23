WITH on_time AS (FROM telemetry WHERE received_ts - ts <= 20000), telemetry AS (FROM on_time)
FROM {{deadlocks}}
