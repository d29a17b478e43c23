SELECT current_edge, count(*) AS n_alerts, capacity
FROM anomalies LEFT JOIN graph_edges ON current_edge = edge_id
WHERE type = 'deadlock'
GROUP BY ALL
