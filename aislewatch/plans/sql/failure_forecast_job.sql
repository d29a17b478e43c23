WITH newest AS (
    SELECT ts AS now, run_id AS current_run FROM telemetry ORDER BY ts DESC NULLS LAST, msg_id LIMIT 1
), readings AS (
    SELECT * REPLACE (current_run AS run_id)
    FROM {{channel_readings}} JOIN newest ON ts BETWEEN now - 300000 AND now
    WHERE current_run IS NULL OR run_id = current_run
)
FROM {{forecasts_from_readings}}
