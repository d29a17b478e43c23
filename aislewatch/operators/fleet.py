"""Current fleet snapshot: each robot's liveness, latest state and status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    max_by,
    nullif,
    struct,
    try_subtract,
    when,
)

from aislewatch.channels import DEFAULT_LIMITS, Limits
from aislewatch.functions.columns import is_true, global_max
from aislewatch.functions.robots import has_robot_id, is_real_robot
from aislewatch.operators.health import build_fleet_state
from aislewatch.operators.missions import RUN_ROBOT_KEYS, robots_without_task
from aislewatch.vocabulary import Command, RobotStatus

# A robot that sends no messages for longer than this is no longer considered live.
STALE_AFTER_MS = 15_000


def latest_per_robot(states: DataFrame, actions: DataFrame, clock: str) -> DataFrame:
    """Return each live robot's latest row by `clock`, with a `decommissioned` flag for that run."""
    decommissioned_robots = (
        actions.filter(col("command") == Command.DECOMMISSION)
        .select(*RUN_ROBOT_KEYS, lit(True).alias("decommissioned"))
        .distinct()
    )
    return (
        states.filter(has_robot_id() & _is_recent(states, clock))
        .groupBy("robot_id")
        .agg(max_by(struct(*states.columns), struct(clock, "msg_id")).alias("newest"))
        .select("newest.*")
        .join(decommissioned_robots, RUN_ROBOT_KEYS, "left")
        .select(*states.columns, is_true("decommissioned").alias("decommissioned"))
    )


def exclude_decommissioned(latest_states: DataFrame) -> DataFrame:
    return latest_states.filter(~col("decommissioned")).drop("decommissioned")


def fleet_snapshot(
    telemetry: DataFrame, actions: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the latest state of every live robot that hasn't been decommissioned."""
    return exclude_decommissioned(
        latest_per_robot(build_fleet_state(telemetry, limits), actions, clock="ts")
    )


def fleet_status(snapshot: DataFrame, experiments: DataFrame) -> DataFrame:
    """Derive the status of each real robot in a snapshot from its goal, health and run config."""
    spare_robots = robots_without_task(experiments).select(
        *RUN_ROBOT_KEYS, lit(True).alias("spare")
    )
    goal = nullif("goal_node", lit(""))
    status = (
        when(goal == col("repair_node"), RobotStatus.IN_REPAIR)
        .when(goal == col("reserve_node"), RobotStatus.BACK_IN_RESERVE)
        .when(col("health_anomaly"), RobotStatus.BROKEN_DOWN)
        .when(goal.isNull() & col("spare"), RobotStatus.RESERVE)
        .otherwise(RobotStatus.IN_SERVICE)
    )
    return (
        snapshot.filter(is_real_robot())
        .join(
            experiments.select("run_id", "repair_node", "reserve_node"),
            "run_id",
            "left",
        )
        .join(spare_robots, RUN_ROBOT_KEYS, "left")
        .select("robot_id", "run_id", "goal_node", status.alias("status"))
    )


def fleet_counts(telemetry: DataFrame) -> DataFrame:
    """Count the real, synthetic and live robots in each run."""
    return (
        telemetry.filter(has_robot_id())
        .withColumn("is_live", _is_recent(telemetry, "ts"))
        .groupBy(*RUN_ROBOT_KEYS)
        .agg(bool_or("is_live").alias("is_live"))
        .groupBy("run_id")
        .agg(
            count_if(is_real_robot()).alias("n_real"),
            count_if(~is_real_robot()).alias("n_synthetic"),
            count_if("is_live").alias("n_live"),
        )
    )


def _is_recent(df: DataFrame, clock: str) -> Column:
    return col(clock) >= global_max(df, try_subtract(clock, lit(STALE_AFTER_MS)))
