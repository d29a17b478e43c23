WITH measured AS NOT MATERIALIZED (
    SELECT msg_id, edge_id, list_pos,
           ((x - x0) * dx + (y - y0) * dy) / nullif(dx * dx + dy * dy, 0) AS along,
           least(greatest(coalesce(along, 0), 0), 1) AS share,
           sqrt((x - (x0 + share * dx)) ** 2 + (y - (y0 + share * dy)) ** 2) AS distance
    FROM telemetry, {{edge_segments}}
    WHERE isfinite(x) AND isfinite(y) AND isfinite(dx) AND isfinite(dy)
), nearest AS (
    SELECT msg_id, arg_min(edge_id, (list_pos, edge_id)) AS edge_id, min(distance) AS distance
    FROM measured
    JOIN (SELECT msg_id, min(distance) AS smallest FROM measured GROUP BY msg_id) USING (msg_id)
    WHERE distance <= smallest + 1e-9
    GROUP BY msg_id
)
SELECT msg_id, edge_id, if(distance < 1e-9, 0, distance) AS distance_m,
       coalesce(edge_id = current_edge, false) AS agrees
FROM telemetry LEFT JOIN nearest USING (msg_id)
