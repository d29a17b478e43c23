"""Shortest-path distances from a set of source nodes in a graph."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

# The graph is replicated to every task, so beyond this the overhead outweighs the parallelism.
MAX_SEARCH_TASKS = 64

_DISTANCES_SCHEMA = "from_node string, to_node string, distance_m double"


def shortest_distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `from_node`, `to_node` and `distance_m` for each source `node_id` and reachable node.

    `edges` has one row per directed edge: `node_id`, `neighbor_id` and a non-negative `length_m`.
    Sources are hash-partitioned across tasks. Each task receives a copy of the graph through the
    shuffle and runs Dijkstra's algorithm once per source. The graph must fit in a task's memory,
    but it is never collected to the driver.
    """
    n_tasks = min(
        sources.sparkSession.sparkContext.defaultParallelism, MAX_SEARCH_TASKS
    )
    task_ids = explode(sequence(lit(0), lit(n_tasks - 1)))
    replicated_edges = edges.select(
        task_ids.alias("task"), "node_id", "neighbor_id", "length_m"
    )
    task_sources = sources.select(
        pmod(F.hash("node_id"), lit(n_tasks)).alias("task"), "node_id"
    )
    return (
        replicated_edges.unionByName(task_sources, allowMissingColumns=True)
        .repartition(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(_compute_distance_batches, _DISTANCES_SCHEMA)
    )


def _compute_distance_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sources, adjacency = set(), defaultdict(list)
    for batch in batches:
        columns = batch.select(["node_id", "neighbor_id", "length_m"]).to_pydict()
        for node, neighbor, length in zip(*columns.values()):
            if neighbor is None:
                sources.add(node)
            else:
                adjacency[node].append((neighbor, length))
    for source in sources:
        distances = _dijkstra(source, adjacency)
        columns = [[source] * len(distances), list(distances), list(distances.values())]
        yield pa.record_batch(columns, names=["from_node", "to_node", "distance_m"])


def _dijkstra(source: str, adjacency: Mapping[str, list]) -> dict[str, float]:
    distances, frontier = {}, [(0.0, source)]
    while frontier:
        distance, node = heapq.heappop(frontier)
        if node in distances:
            continue
        distances[node] = distance
        for neighbor, length in adjacency.get(node, ()):
            if neighbor not in distances:
                heapq.heappush(frontier, (distance + length, neighbor))
    return distances
