SELECT run_id, robot_id, count(*) AS n_legs, count(*) - count(route.distance_m) AS n_unreachable,
       sum(leg.distance_m) AS straight_m,
       CASE WHEN count(*) = count(route.distance_m) THEN sum(route.distance_m) END AS route_m
FROM {{mission_legs}} leg LEFT JOIN {{graph_distances}} route USING (from_node, to_node)
GROUP BY run_id, robot_id
