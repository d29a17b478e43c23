"""Livelock detection: find robots that keep moving but get no closer to their goal.

Progress is checked against a baseline message. The first message at least `CHECK_INTERVAL_MS`
after the baseline triggers a progress check and becomes the next baseline; a goal change resets the
baseline without a check. Consecutive checks without progress form a stall, which raises one alert
once it has lasted `MIN_STALL_MS`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from aislewatch.functions.columns import is_true
from aislewatch.functions.numeric import elapsed, epoch_ms_to_timestamp, seconds_between
from aislewatch.functions.robots import has_robot_id_and_timestamp
from aislewatch.operators.sessions import ROBOT_TIMELINE, SESSION_GAP_MS
from aislewatch.operators.site import Site
from aislewatch.primitives.spacing import (
    BLOCK_COLUMN,
    with_block_id,
    downsample_by_min_gap,
)
from aislewatch.primitives.staging import materialize
from aislewatch.primitives.timeline import (
    SLICE_COLUMN,
    rows_before_current,
    rows_through_current,
)
from aislewatch.schemas import DOUBLE, LONG, STRING, record
from aislewatch.session import union_all
from aislewatch.vocabulary import TaskState

CHECK_INTERVAL_MS = 10_000
MIN_PROGRESS_M = 0.5
MIN_STALL_MS = 60_000

# Per-robot session state needed to process later messages.
STATE_SCHEMA = record(
    robot_id=STRING,
    last=record(ts=LONG, run_id=STRING),
    baseline=record(ts=LONG, goal_node=STRING, dist_to_goal=DOUBLE),
    stall=record(
        ts=LONG, stall_start_ts=LONG, min_dist=DOUBLE, max_dist=DOUBLE, n_msgs=LONG
    ),
)

_MESSAGE_COLUMNS = ["robot_id", "ts", "msg_id", "run_id"]


def detect_livelocks(
    telemetry: DataFrame, site: Site, state: DataFrame | None = None
) -> DataFrame:
    """Return one alert per stall, raised at the first check once it has lasted `MIN_STALL_MS`.

    Passing the `state` of earlier messages (see `STATE_SCHEMA`) resumes detection after them.
    """
    _, baselines = _sessions_and_baselines(telemetry, site, state)
    return _build_alerts(_stalled_checks(baselines, state))


def detect_livelocks_with_state(
    telemetry: DataFrame, site: Site, state: DataFrame | None, now_ts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `detect_livelocks` alerts and the state of sessions still open at `now_ts`."""
    slices, baselines = _sessions_and_baselines(telemetry, site, state)
    baselines = materialize(baselines)
    stalled_checks = _stalled_checks(baselines, state)
    state_sources = [
        slices.withColumn("last", struct(col("last_ts").alias("ts"), "run_id")),
        baselines,
        stalled_checks.filter("is_latest").withColumn(
            "stall", struct(*STATE_SCHEMA["stall"].dataType.names)
        ),
    ]
    state_fields = STATE_SCHEMA.names[1:]
    sessions = (
        union_all(
            df.select("robot_id", "session", field)
            for df, field in zip(state_sources, state_fields)
        )
        .groupBy("robot_id", "session")
        .agg(*(F.max(field).alias(field) for field in state_fields))
    )
    is_open = col("last.ts") >= now_ts - SESSION_GAP_MS
    return _build_alerts(stalled_checks), sessions.filter(is_open).drop("session")


def _sessions_and_baselines(
    telemetry: DataFrame, site: Site, state: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the sessionized time slices and the progress baselines.

    Sessionization scans only four columns. Distances are computed and shuffled only once.
    """
    messages = telemetry.filter(has_robot_id_and_timestamp())
    is_moving = is_true(col("task_state") == TaskState.MOVING).alias("is_moving")
    session_events = messages.select(_MESSAGE_COLUMNS)
    goal_distances = site.with_dist_to_goal(messages)
    goal_distances = goal_distances.select(
        *_MESSAGE_COLUMNS, "goal_node", "dist_to_goal", is_moving
    )
    if state is not None:
        session_events = union_all([session_events, _restore_state_rows(state, "last")])
        goal_distances = union_all(
            [
                goal_distances,
                _restore_state_rows(state, "last"),
                _restore_state_rows(state, "baseline"),
            ]
        )
    slices = _sessionize_slices(session_events)
    return slices, _with_previous_baseline(_find_baselines(goal_distances, slices))


def _restore_state_rows(state: DataFrame, field: str) -> DataFrame:
    """Flatten one state field into rows of session 0. The rows have no `msg_id`."""
    non_null_state = state.filter(col(field).isNotNull())
    return non_null_state.select(
        "robot_id", lit(0).cast("long").alias("session"), f"{field}.*"
    )


def _sessionize_slices(messages: DataFrame) -> DataFrame:
    """Return each robot's one-minute slices with `session` and the last known run before/after."""
    timeline = ROBOT_TIMELINE
    run_sort_key = when(col("run_id").isNotNull(), struct("ts", "msg_id"))
    gap_ms = elapsed(lag("last_ts").over(timeline.across_slices), "first_ts")
    session_window = timeline.across_slices.partitionBy("robot_id", "session")
    last_run = last("stated_run", ignorenulls=True)
    return (
        timeline.summarize(
            timeline.cut(messages),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("run_id", run_sort_key).alias("stated_run"),
        )
        .withColumn("after_gap", gap_ms > SESSION_GAP_MS)
        .withColumn("session", count_if("after_gap").over(timeline.across_slices))
        .withColumn("earlier_run", last_run.over(rows_before_current(session_window)))
        .withColumn("run_id", last_run.over(rows_through_current(session_window)))
    )


def _find_baselines(goal_distances: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the timestamps that set a `baseline`, each with its first message with a distance."""
    previous_run = col("earlier_run").alias("run_id")
    seeded = ROBOT_TIMELINE.seed(
        ROBOT_TIMELINE.cut(goal_distances), slices, "session", previous_run
    )
    slice_window = replace(ROBOT_TIMELINE, keys=["robot_id", BLOCK_COLUMN]).within_slice
    session = col("first.session")
    goal = col("goal_node")

    # For equal timestamps, only the first message can trigger a check; the last goal change wins.
    message_struct = struct(
        "msg_id", "session", "run_id", goal, "dist_to_goal", "is_moving"
    )
    candidates = (
        with_block_id(seeded, SLICE_COLUMN)
        .repartition("robot_id", BLOCK_COLUMN)
        .withColumn(
            "session",
            first("session", ignorenulls=True).over(rows_through_current(slice_window)),
        )
        .withColumn(
            "run_id",
            last("run_id", ignorenulls=True).over(rows_through_current(slice_window)),
        )
        .filter(col("dist_to_goal").isNotNull())
        .withColumn("has_new_goal", goal != lag(goal).over(slice_window))
        .groupBy("robot_id", BLOCK_COLUMN, SLICE_COLUMN, "ts")
        .agg(
            F.min(message_struct).alias("first"),
            F.max(when(col("has_new_goal"), message_struct)).alias("turn"),
        )
    )
    baseline_message = coalesce("turn", "first")
    phase_keys = tuple(
        struct(session, m.goal_node.alias("goal"))
        for m in (col("first"), baseline_message)
    )
    downsampled = downsample_by_min_gap(
        candidates.drop(SLICE_COLUMN),
        ["robot_id"],
        "ts",
        CHECK_INTERVAL_MS,
        isnotnull("turn"),
        phase_keys,
    )
    baseline = struct(
        "ts",
        *(baseline_message[name].alias(name) for name in ("goal_node", "dist_to_goal")),
    )
    return downsampled.select(
        "robot_id", BLOCK_COLUMN, "ts", "first.*", baseline.alias("baseline")
    )


def _with_previous_baseline(baselines: DataFrame) -> DataFrame:
    """Add the `previous` baseline of the session.

    If a robot's goal keeps changing, every message becomes a baseline. To limit skew, those too
    early to be checks are dropped per block, before the robot's baselines are shuffled to one task.
    """
    session_window = Window.partitionBy("robot_id", "session").orderBy("ts")
    block_window = session_window.partitionBy("robot_id", BLOCK_COLUMN, "session")
    is_too_soon = col("ts") - col("previous.ts") < CHECK_INTERVAL_MS
    return (
        baselines.withColumn("previous", lag("baseline").over(block_window))
        .withColumn("ends_block", lead("ts").over(block_window).isNull())
        .filter(col("ends_block") | ~is_true(is_too_soon))
        .withColumn(
            "previous", coalesce("previous", lag("baseline").over(session_window))
        )
    )


def _stalled_checks(baselines: DataFrame, state: DataFrame | None) -> DataFrame:
    """Return the checks that found no progress, with running aggregates for each stall."""
    distance = col("dist_to_goal")
    previous = col("previous")
    is_check_due = col("ts") - previous.ts >= CHECK_INTERVAL_MS
    is_stalled = col("is_moving") & (previous.dist_to_goal - distance < MIN_PROGRESS_M)
    checks = baselines.filter(
        is_check_due & (col("goal_node") == previous.goal_node)
    ).select(
        *_MESSAGE_COLUMNS,
        "session",
        is_stalled.alias("is_stalled"),
        previous.ts.alias("stall_start_ts"),
        distance.alias("min_dist"),
        distance.alias("max_dist"),
        lit(1).alias("n_msgs"),
    )
    if state is not None:
        open_stalls = _restore_state_rows(state, "stall").withColumn(
            "is_stalled", lit(True)
        )
        checks = union_all([checks, open_stalls])

    session_window = Window.partitionBy("robot_id", "session").orderBy("ts")
    aggregations = {
        "stall_start_ts": F.min,
        "min_dist": F.min,
        "max_dist": F.max,
        "n_msgs": F.sum,
    }
    stall_window = session_window.partitionBy("robot_id", "session", "n_recoveries")
    return (
        checks.withColumn(
            "n_recoveries", count_if(~col("is_stalled")).over(session_window)
        )
        .withColumn("is_latest", lead("ts").over(session_window).isNull())
        .filter("is_stalled")
        .withColumns(
            {
                name: agg_fn(name).over(stall_window)
                for name, agg_fn in aggregations.items()
            }
        )
    )


def _build_alerts(stalled_checks: DataFrame) -> DataFrame:
    """Build one alert per stall from its first check that reaches `MIN_STALL_MS`.

    A restored stall that is long enough has already alerted. Its row ranks first and has no
    `msg_id`, which suppresses a duplicate alert.
    """
    stall_window = Window.partitionBy("robot_id", "session", "n_recoveries").orderBy(
        "ts"
    )
    return (
        stalled_checks.filter(col("ts") - col("stall_start_ts") >= MIN_STALL_MS)
        .withColumn("confirmation", row_number().over(stall_window))
        .filter((col("confirmation") == 1) & col("msg_id").isNotNull())
        .select(
            "msg_id",
            "robot_id",
            "run_id",
            epoch_ms_to_timestamp("stall_start_ts").alias("window_start"),
            epoch_ms_to_timestamp("ts").alias("window_end"),
            "min_dist",
            "max_dist",
            seconds_between("stall_start_ts", "ts").alias("stall_duration_s"),
            "n_msgs",
        )
    )
