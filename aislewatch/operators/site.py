"""The site graph: map matching of robot positions and shortest-path distances to their goals."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
)

from aislewatch.functions.columns import is_true
from aislewatch.functions.geometry import (
    distance_to_point,
    distance_to_segment,
    projection_fraction,
    with_bearing,
)
from aislewatch.functions.numeric import is_finite, snap_to_zero
from aislewatch.primitives.nearest import NearestIndex
from aislewatch.primitives.shortest_paths import shortest_distances
from aislewatch.primitives.staging import as_lookup, materialize
from aislewatch.session import run_concurrently
from aislewatch.vocabulary import NodeKind


class Site:
    """The site map as an undirected graph of nodes and edges.

    The lookups derived from the map are built lazily and then shared by all query plans that use
    this instance.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self.nodes = nodes
        self.edges = edges
        self._lookups = None

    @property
    def located_nodes(self) -> DataFrame:
        return self.nodes.filter(_has_position())

    @property
    def lanes(self) -> DataFrame:
        """The traversable edges: both endpoints exist and the length is finite and non-negative."""
        return self._edges_with_segments().filter(
            is_finite("length_m") & (col("length_m") >= 0)
        )

    def distances(self, source_ids: DataFrame | None = None) -> DataFrame:
        """Compute the shortest-path distance along the lanes to every reachable node.

        Searches start from the known nodes in `source_ids`, a single-column DataFrame, or from all
        nodes if it is omitted.
        """
        sources = self.nodes.select("node_id")
        if source_ids is not None:
            sources = sources.join(source_ids.toDF("node_id").distinct(), "node_id")
        return shortest_distances(sources, _to_directed_edges(self.lanes))

    def routable_adjacency(self) -> DataFrame:
        """Return the adjacency list for working robots, excluding repair and reserve bays."""
        is_bay = is_true(col("kind").isin(NodeKind.REPAIR, NodeKind.RESERVE))
        routable_site = Site(self.nodes.filter(~is_bay), self.edges)
        return _to_directed_edges(routable_site._edges_with_segments()).select(
            "node_id",
            "neighbor_id",
            "edge_id",
            "length_m",
            "capacity",
            count("*").over(Window.partitionBy("node_id")).alias("degree"),
        )

    def node_index(
        self, kind: NodeKind | None = None, *, few_points: bool = False
    ) -> NearestIndex:
        nodes = (
            self.located_nodes.filter(col("kind") == kind)
            if kind
            else self.located_nodes
        )
        features = nodes.select("node_id", "list_pos", "x", "y").toDF(
            "id", "priority", "x", "y"
        )
        return NearestIndex(features, distance_to_point, few_points=few_points)

    def edge_index(self) -> NearestIndex:
        edges = Site(self.located_nodes, self.edges)._edges_with_segments()
        features = edges.withColumn("segment", with_bearing(col("segment"))).select(
            col("edge_id").alias("id"), col("list_pos").alias("priority"), "segment.*"
        )
        return NearestIndex(features, distance_to_segment)

    def frozen(self) -> "Site":
        """Return a snapshot with prebuilt lookups, unaffected by later changes to the map files."""
        copy_jobs = [partial(materialize, table) for table in (self.nodes, self.edges)]
        *tables, lookups = run_concurrently(
            self.nodes.sparkSession, [*copy_jobs, self._placing_lookups]
        )
        site = Site(*tables)
        site._lookups = lookups
        return site

    def with_dist_to_goal(self, telemetry: DataFrame) -> DataFrame:
        """Add `dist_to_goal`, the remaining distance along the lanes, or null if it is unknown.

        A robot on a known lane is routed via the endpoint that gives the shorter total distance.
        Any other robot is snapped to its nearest node. Shortest paths are computed only from the
        goal nodes present in `telemetry`.
        """
        goals = telemetry.select("goal_node")
        (lanes, node_index), goal_distances = run_concurrently(
            self.nodes.sparkSession,
            [self._placing_lookups, lambda: as_lookup(self.distances(goals))],
        )
        lane = col("lane")
        needs_node = lane.isNull() & col("goal_node").isNotNull()
        matched = node_index.with_nearest(
            telemetry.join(lanes, "current_edge", "left"), needs_node
        )
        for endpoint in ("from_node", "to_node"):
            endpoint_distances = goal_distances.toDF(
                "goal_node", endpoint, f"beyond_{endpoint}"
            )
            matched = matched.withColumn(
                endpoint, coalesce(lane[endpoint], "nearest.id")
            )
            matched = matched.join(endpoint_distances, [endpoint, "goal_node"], "left")

        fraction = projection_fraction(lane.segment, col("x"), col("y"))
        length = coalesce(lane.length_m, lit(0.0))
        min_distance = least(
            fraction * length + col("beyond_from_node"),
            (1 - fraction) * length + col("beyond_to_node"),
        )
        distance = when(_has_position(), snap_to_zero(min_distance))
        return matched.select(*telemetry.columns, distance.alias("dist_to_goal"))

    def _placing_lookups(self) -> list:
        """Return the lane lookup (by edge id) and the node index, building them on first use."""
        if self._lookups is None:
            lane = struct("from_node", "to_node", "length_m", "segment")
            lanes = self.lanes.select(
                col("edge_id").alias("current_edge"), lane.alias("lane")
            )
            builders = [
                partial(as_lookup, lanes),
                partial(self.node_index, few_points=True),
            ]
            self._lookups = run_concurrently(self.nodes.sparkSession, builders)
        return self._lookups

    def _edges_with_segments(self) -> DataFrame:
        """Return the edges whose endpoints both exist, with the line `segment` between them."""
        positions = self.nodes.select("node_id", "x", "y")
        deltas = [(col(f"to_{axis}") - col(axis)).alias(f"d{axis}") for axis in "xy"]
        return (
            self.edges.join(positions.toDF("from_node", "x", "y"), "from_node")
            .join(positions.toDF("to_node", "to_x", "to_y"), "to_node")
            .select(*self.edges.columns, struct("x", "y", *deltas).alias("segment"))
        )


def nearest_nodes(telemetry: DataFrame, site: Site) -> DataFrame:
    """Return the node nearest to each reported position."""
    return (
        site.node_index()
        .with_nearest(telemetry)
        .select("msg_id", *_nearest_columns("node_id"))
    )


def nearest_edges(telemetry: DataFrame, site: Site) -> DataFrame:
    """Return the edge nearest to each reported position and whether it matches `current_edge`."""
    is_same_edge = is_true(col("nearest.id") == col("current_edge"))
    matched = site.edge_index().with_nearest(telemetry)
    return matched.select(
        "msg_id", *_nearest_columns("edge_id"), is_same_edge.alias("agrees")
    )


def _nearest_columns(id_col: str) -> list[Column]:
    return [
        col("nearest.id").alias(id_col),
        snap_to_zero("nearest.distance").alias("distance_m"),
    ]


def _has_position() -> Column:
    return is_finite("x") & is_finite("y")


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    """Return one (`node_id`, `neighbor_id`) row per edge direction; a self-loop yields one row."""
    directions = [
        struct(col(src).alias("node_id"), col(dst).alias("neighbor_id"))
        for src, dst in (("from_node", "to_node"), ("to_node", "from_node"))
    ]
    return edges.select("*", inline(array_distinct(array(*directions))))
