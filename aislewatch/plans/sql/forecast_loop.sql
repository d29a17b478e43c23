WITH on_time AS (FROM telemetry WHERE received_ts - ts <= 30000), telemetry AS (FROM on_time)
FROM {{rolling_forecasts}}
