"""Pose extrapolation and task state inference from a robot's reported velocities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    greatest,
    lag,
    lead,
    least,
    lit,
    sin,
    struct,
    when,
)

from aislewatch.functions.columns import is_true, global_max
from aislewatch.functions.numeric import elapsed, finite, snap_to_zero
from aislewatch.functions.robots import has_robot_id_and_timestamp
from aislewatch.operators.sessions import ROBOT_TIMELINE
from aislewatch.operators.site import Site
from aislewatch.primitives.timeline import rows_before_current, rows_through_current
from aislewatch.vocabulary import NodeKind, TaskState

MAX_EXTRAPOLATION_MS = 3_000

# A robot with a goal is blocked after this long with no linear or angular speed above `MIN_SPEED`.
BLOCKED_AFTER_MS = 5_000
MIN_SPEED = 0.02
CHARGING_RADIUS_M = 0.5


def extrapolate_poses(telemetry: DataFrame) -> DataFrame:
    """Extrapolate each message's pose up to the robot's next message using dead reckoning."""
    timeline = ROBOT_TIMELINE
    sliced = timeline.cut(telemetry.filter(has_robot_id_and_timestamp()))
    overlapped = timeline.overlap(
        sliced, timeline.offset < MAX_EXTRAPOLATION_MS, step=-1
    )

    # If the next message is beyond the overlap, the global max `ts` is equivalent: both hit the cap.
    end_ts = coalesce("next_ts", global_max(telemetry, "ts"))
    elapsed_s = least(elapsed("ts", end_ts), lit(MAX_EXTRAPOLATION_MS)) / 1000
    heading, speed = finite("theta"), finite("v_lin")

    def extrapolate(name: str, rate: Column) -> Column:
        return snap_to_zero(finite(name) + rate * col("dt_s")).alias(f"est_{name}")

    return (
        timeline.own_rows(
            overlapped.withColumn("next_ts", lead("ts").over(timeline.within_slice))
        )
        .withColumn("dt_s", elapsed_s)
        .select(
            "msg_id",
            "robot_id",
            "dt_s",
            extrapolate("x", speed * cos(heading)),
            extrapolate("y", speed * sin(heading)),
            extrapolate("theta", coalesce(finite("v_ang"), lit(0.0))),
        )
    )


def audit_task_states(telemetry: DataFrame, site: Site) -> DataFrame:
    """Compare each message's reported task state with one derived from goal, motion and position."""
    has_goal = col("goal_node").isNotNull()
    derived_state = (
        when(has_goal & col("recently_active"), TaskState.MOVING)
        .when(has_goal, TaskState.BLOCKED)
        .when(col("nearest.distance") < CHARGING_RADIUS_M, TaskState.CHARGING)
        .otherwise(TaskState.IDLE)
    )
    messages = _with_recent_activity(telemetry.filter(has_robot_id_and_timestamp()))
    return (
        site.node_index(NodeKind.CHARGING)
        .with_nearest(messages, wanted=~has_goal)
        .withColumn("derived_state", derived_state)
        .withColumn("agrees", is_true(col("task_state") == col("derived_state")))
        .select("msg_id", "robot_id", "derived_state", "agrees")
    )


def _with_recent_activity(messages: DataFrame) -> DataFrame:
    """Add `recently_active`: whether the robot moved or changed goal within `BLOCKED_AFTER_MS`."""
    timeline = ROBOT_TIMELINE
    in_overlap = timeline.in_last(BLOCKED_AFTER_MS)
    is_moving = greatest(F.abs(finite("v_lin")), F.abs(finite("v_ang"))) > MIN_SPEED
    overlapped = timeline.overlap(
        timeline.cut(messages.withColumn("moves", is_moving)), in_overlap, 1
    )

    # Seed each slice with the goal of the last message before the overlap, regardless of its age.
    before_overlap = when(~in_overlap, struct("ts", "msg_id", "goal_node"))
    summaries = timeline.summarize(overlapped, F.max(before_overlap).alias("last"))
    previous_goal = (
        F.max("last").over(rows_before_current(timeline.across_slices)).goal_node
    )
    seeded = timeline.seed(overlapped, summaries, previous_goal.alias("goal_node"))

    is_same_goal = col("goal_node").eqNullSafe(
        lag("goal_node").over(timeline.within_slice)
    )
    last_active_ts = F.max("active_ts").over(
        rows_through_current(timeline.within_slice)
    )
    return timeline.own_rows(
        seeded.withColumn(
            "active_ts", when(col("moves") | ~is_same_goal, col("ts"))
        ).withColumn("recently_active", col("ts") - last_active_ts <= BLOCKED_AFTER_MS)
    )
