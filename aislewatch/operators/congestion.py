"""Lane congestion: deadlock detection and capacity checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    size,
    sort_array,
    window,
)

from aislewatch.functions.numeric import floor_to, epoch_ms_to_timestamp
from aislewatch.functions.robots import has_robot_id_and_timestamp
from aislewatch.vocabulary import AlertType, TaskState

DEADLOCK_WINDOW_MS = 20_000
DEADLOCK_SLIDE_MS = 10_000
OCCUPANCY_WINDOW_MS = 5_000


def is_blocked() -> Column:
    return (col("task_state") == TaskState.BLOCKED) & has_robot_id_and_timestamp()


def detect_deadlocks(telemetry: DataFrame) -> DataFrame:
    """Emit one alert per lane and sliding window in which two or more robots were blocked."""
    durations = [
        f"{duration_ms} milliseconds"
        for duration_ms in (DEADLOCK_WINDOW_MS, DEADLOCK_SLIDE_MS)
    ]
    return (
        telemetry.filter(is_blocked())
        .groupBy(window(epoch_ms_to_timestamp("ts"), *durations), "current_edge")
        .agg(collect_set("robot_id").alias("robots"), F.min("run_id").alias("run_id"))
        .filter(size("robots") > 1)
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "current_edge",
            sort_array("robots").alias("robots"),
            "run_id",
        )
    )


def edges_over_capacity(telemetry: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each lane and 5-second tumbling window where the robot count exceeds capacity."""
    occupancy = (
        telemetry.filter(has_robot_id_and_timestamp())
        .groupBy(
            col("current_edge").alias("edge_id"),
            floor_to("ts", OCCUPANCY_WINDOW_MS).alias("start_ts"),
        )
        .agg(count_distinct("robot_id").alias("n_robots"))
    )
    return (
        occupancy.join(edges, "edge_id")
        .filter(col("n_robots") > col("capacity"))
        .select(
            "edge_id",
            epoch_ms_to_timestamp("start_ts").alias("window_start"),
            "capacity",
            "n_robots",
            (col("capacity") == 1).alias("single_lane"),
        )
    )


def deadlocks_per_edge(anomalies: DataFrame, edges: DataFrame) -> DataFrame:
    """Count stored deadlock alerts per lane and join each lane's capacity."""
    capacities = edges.select(col("edge_id").alias("current_edge"), "capacity")
    return (
        anomalies.filter(col("type") == AlertType.DEADLOCK)
        .groupBy("current_edge")
        .agg(count("*").alias("n_alerts"))
        .join(capacities, "current_edge", "left")
    )
