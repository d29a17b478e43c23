WITH routable AS (
    SELECT node_id FROM graph_nodes WHERE kind IS NULL OR kind NOT IN ('repair', 'reserve')
), moves AS (
    SELECT from_node AS node_id, to_node AS neighbor_id, edge_id, length_m, capacity FROM graph_edges
    UNION
    SELECT to_node, from_node, edge_id, length_m, capacity FROM graph_edges
)
SELECT *, count(*) OVER (PARTITION BY node_id) AS degree
FROM moves
WHERE node_id IN (FROM routable) AND neighbor_id IN (FROM routable)
