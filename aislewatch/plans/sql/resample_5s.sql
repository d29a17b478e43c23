WITH means AS (
    SELECT run_id, robot_id, channel, floor(ts / 5000)::BIGINT * 5000 AS bucket_ts,
           avg(value) AS value, count(*) AS n_readings
    FROM {{channel_readings}}
    WHERE robot_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(bucket_ts) OVER in_order - bucket_ts AS span, lead(value) OVER in_order - value AS rise
    FROM means
    WINDOW in_order AS (PARTITION BY run_id, robot_id, channel ORDER BY bucket_ts)
    QUALIFY span <= 300000
)
FROM means
UNION ALL
SELECT run_id, robot_id, channel, bucket_ts + step, value + rise * step / span, 0
FROM (SELECT *, unnest(range(5000, span, 5000)) AS step FROM gaps)
