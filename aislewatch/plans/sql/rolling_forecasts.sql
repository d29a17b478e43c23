WITH ticks AS (
    SELECT DISTINCT run_id AS ticking_run, ceil(ts / 20000)::BIGINT * 20000 AS now
    FROM telemetry
    WHERE ts IS NOT NULL AND robot_id IS NOT NULL
), readings AS (
    FROM {{channel_readings}}
    JOIN ticks ON run_id IS NOT DISTINCT FROM ticking_run AND ts BETWEEN now - 300000 AND now
)
FROM {{forecasts_from_readings}}
