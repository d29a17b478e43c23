"""Run configuration: fleet members, their missions and reserve robots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    first,
    greatest,
    hypot,
    lag,
    lit,
    min_by,
    posexplode,
    row_number,
    when,
)

from aislewatch.operators.site import Site
from aislewatch.primitives.staging import as_lookup
from aislewatch.vocabulary import RunKind

# A leg's timeout is its travel time at slow speed plus a margin, and at least `MIN_TIMEOUT_S`.
SLOW_PACE_M_PER_S = 0.15
TIMEOUT_MARGIN_S = 20.0
MIN_TIMEOUT_S = 60.0

RUN_ROBOT_KEYS = ["run_id", "robot_id"]


def fleet_members(experiments: DataFrame) -> DataFrame:
    """Return one row per run and robot, with the `list_pos` and `start_node` of its first entry."""
    return _first_entries(experiments, "fleet", "start_node")


def first_tasks(experiments: DataFrame) -> DataFrame:
    """Return the first task's `goal_sequence` for each run and robot that has a task."""
    return _first_entries(experiments, "tasks", "goal_sequence")


def robots_without_task(experiments: DataFrame) -> DataFrame:
    return fleet_members(experiments).join(
        first_tasks(experiments), RUN_ROBOT_KEYS, "left_anti"
    )


def reserve_robots(experiments: DataFrame) -> DataFrame:
    """Return the reserve robots of each real-fleet run, ranked in dispatch order."""
    run_window = Window.partitionBy("run_id").orderBy("list_pos")
    return robots_without_task(
        experiments.filter(col("run_kind") == RunKind.FLEET)
    ).select(
        *RUN_ROBOT_KEYS,
        "start_node",
        row_number().over(run_window).alias("reserve_rank"),
    )


def mission_legs(experiments: DataFrame, site: Site) -> DataFrame:
    """Split each mission that starts on the map into straight-line legs, skipping unknown goals."""
    waypoint_ids = concat(array("start_node"), "goal_sequence")
    waypoints = (
        fleet_members(experiments)
        .join(first_tasks(experiments), RUN_ROBOT_KEYS)
        .select(*RUN_ROBOT_KEYS, posexplode(waypoint_ids).alias("stop_no", "node_id"))
        .join(site.located_nodes, "node_id")
    )
    mission_window = Window.partitionBy(*RUN_ROBOT_KEYS).orderBy("stop_no")
    distance = hypot(*[col(axis) - lag(axis).over(mission_window) for axis in "xy"])
    base_timeout_s = col("distance_m") / SLOW_PACE_M_PER_S + TIMEOUT_MARGIN_S
    return (
        waypoints.select(
            *RUN_ROBOT_KEYS,
            (col("stop_no") - 1).alias("goal_pos"),
            lag("node_id").over(mission_window).alias("from_node"),
            col("node_id").alias("to_node"),
            distance.alias("distance_m"),
            (first("stop_no").over(mission_window) == 0).alias("starts_on_map"),
        )
        .filter(col("starts_on_map") & (col("goal_pos") >= 0))
        .drop("starts_on_map")
        .withColumn("timeout_s", greatest(base_timeout_s, lit(MIN_TIMEOUT_S)))
    )


def mission_route_lengths(experiments: DataFrame, site: Site) -> DataFrame:
    """Compute each mission's straight-line length and its route length along the lanes.

    `route_m` is null if any leg is unreachable.
    """
    legs = mission_legs(experiments, site)
    routes = site.distances(legs.select("from_node")).withColumnRenamed(
        "distance_m", "route_m"
    )
    n_unreachable = count_if(col("route_m").isNull())
    return (
        legs.join(as_lookup(routes), ["from_node", "to_node"], "left")
        .groupBy(*RUN_ROBOT_KEYS)
        .agg(
            count("*").alias("n_legs"),
            n_unreachable.alias("n_unreachable"),
            F.sum("distance_m").alias("straight_m"),
            when(n_unreachable == 0, F.sum("route_m")).alias("route_m"),
        )
    )


def _first_entries(experiments: DataFrame, array_column: str, field: str) -> DataFrame:
    return (
        experiments.select(
            "run_id", posexplode(array_column).alias("list_pos", "entry")
        )
        .select("run_id", "list_pos", "entry.*")
        .filter(col("robot_id").isNotNull())
        .groupBy(*RUN_ROBOT_KEYS)
        .agg(
            F.min("list_pos").alias("list_pos"), min_by(field, "list_pos").alias(field)
        )
    )
