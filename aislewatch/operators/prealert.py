"""Failure pre-alerts: repeated soft limit crossings on a channel signal an imminent failure.

A channel alerts when it has crossed the limit `MIN_CROSSINGS` times within `WINDOW_MS`. Further
alerts are suppressed for the rest of that episode, which ends when a message has no crossing in
its window or when the robot's session ends.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    when,
)

from aislewatch.channels import (
    CHANNEL_NAMES,
    CHANNELS,
    DEFAULT_LIMITS,
    Limits,
    unpivot_channels,
)
from aislewatch.functions.columns import any_of, switch
from aislewatch.functions.numeric import elapsed
from aislewatch.functions.robots import has_robot_id_and_timestamp
from aislewatch.operators.sessions import ROBOT_TIMELINE, SESSION_GAP_MS
from aislewatch.primitives.staging import materialize
from aislewatch.primitives.timeline import rows_unbounded, rows_through_current
from aislewatch.schemas import BOOLEAN, DOUBLE, LONG, STRING, record
from aislewatch.session import union_all

WINDOW_MS = 60_000
MIN_CROSSINGS = 3
LEAD_TIME_S = 60.0

COUNT_COLUMNS = {
    "motor_temp": "n_temp",
    "motor_current": "n_current",
    "battery_pct": "n_battery",
}

# State schema for a robot's open session: its last message and each channel's last few crossings,
# with a flag for whether the episode had alerted as of that crossing.
MEMORY = record(
    record(robot_id=STRING, ts=LONG, msg_id=LONG, run_id=STRING, has_alerted=BOOLEAN),
    **dict.fromkeys(CHANNEL_NAMES, DOUBLE),
)

_TIMELINE = replace(ROBOT_TIMELINE, slice_width=WINDOW_MS)


def mask_non_crossings(telemetry: DataFrame, limits: Limits) -> DataFrame:
    """Null out every channel reading that isn't past its soft limit."""
    return telemetry.withColumns(
        {c.name: when(c.breaks_soft_limit(limits), col(c.name)) for c in CHANNELS}
    )


def crossing_counts(telemetry: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Count each channel's crossings in the trailing window ending at each message."""
    has_crossing = coalesce(*CHANNEL_NAMES).isNotNull()
    messages = _TIMELINE.overlap(
        _sliced_crossings(telemetry, limits), has_crossing, step=1
    )

    # Two expanding frames take one pass each, whereas Spark recomputes a sliding frame per row.
    messages = messages.withColumn("offset", _TIMELINE.offset)
    running_window = rows_through_current(
        _TIMELINE.within_slice.orderBy("offset", "msg_id")
    )
    expired_window = _TIMELINE.within_slice.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -WINDOW_MS - 1
    )
    counts = {
        column: count(channel).over(running_window)
        - count(channel).over(expired_window)
        for channel, column in COUNT_COLUMNS.items()
    }
    return _TIMELINE.own_rows(messages.withColumns(counts)).select(
        "msg_id", "robot_id", "ts", *counts
    )


def detect_prealerts(
    telemetry: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    state: DataFrame | None = None,
) -> DataFrame:
    """Return at most one pre-alert per robot, channel and episode.

    Given the `state` from earlier messages (schema `MEMORY`), detection resumes as if those
    messages had been processed first.
    """
    return _build_alerts(
        _assign_episodes(_sessionize_messages(telemetry, limits, state)), limits
    )


def detect_prealerts_with_state(
    telemetry: DataFrame, limits: Limits, state: DataFrame | None, now_ts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pre-alerts and the new state (schema `MEMORY`) for sessions open at `now_ts`."""
    by_robot = _event_time_window("robot_id")
    messages = materialize(
        _sessionize_messages(telemetry, limits, state)
        .withColumn("last_ts", F.max("ts").over(rows_unbounded(by_robot)))
        .withColumn("is_last", lead("ts").over(by_robot).isNull())
    )
    active_messages = messages.filter(col("last_ts") >= now_ts - SESSION_GAP_MS)
    by_episode = _event_time_window("robot_id", "session", "channel", "episode")
    crossings = (
        _assign_episodes(active_messages)
        .withColumn(
            "has_alerted", bool_or("is_frequent").over(rows_through_current(by_episode))
        )
        .withColumn(
            "is_recent", lead("ts", MIN_CROSSINGS - 1).over(by_episode).isNull()
        )
        .filter(col("is_recent") & (elapsed("ts", "last_ts") <= WINDOW_MS))
        .withColumns(
            {c: switch("channel", {c: col("current_value")}) for c in CHANNEL_NAMES}
        )
    )
    last_messages = active_messages.filter("is_last").select(
        "robot_id", "ts", "msg_id", "run_id"
    )
    new_state = union_all([crossings.select(MEMORY.names), last_messages])
    return _build_alerts(_assign_episodes(messages), limits), new_state


def _event_time_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ts", "msg_id")


def _sessionize_messages(
    telemetry: DataFrame, limits: Limits, state: DataFrame | None
) -> DataFrame:
    """Prune messages, add `session` and `previous_ts`, and forward-fill `run_id` per session."""
    messages = _prune_messages(_sliced_crossings(telemetry, limits))
    messages = messages.withColumn("has_alerted", lit(None).cast("boolean"))
    messages = messages.select(*MEMORY.names, "previous_ts")
    by_robot = _event_time_window("robot_id")
    by_session = _event_time_window("robot_id", "session")
    is_new_session = elapsed("previous_ts", "ts") > SESSION_GAP_MS
    return (
        (messages if state is None else union_all([messages, state]))
        .withColumn("previous_ts", coalesce("previous_ts", lag("ts").over(by_robot)))
        .withColumn("session", count_if(is_new_session).over(by_robot))
        .withColumn("run_id", last("run_id", ignorenulls=True).over(by_session))
    )


def _assign_episodes(messages: DataFrame) -> DataFrame:
    """Return one row per crossing with its `episode` and the `is_frequent` alert condition."""
    by_channel = _event_time_window("robot_id", "session", "channel")
    ts = col("ts")
    is_frequent = ts - lag(ts, MIN_CROSSINGS - 1).over(by_channel) <= WINDOW_MS
    return (
        unpivot_channels(messages, "current_value")
        .filter(col("current_value").isNotNull())
        .select(
            "*",
            (col("previous_ts") - lag(ts).over(by_channel) > WINDOW_MS).alias(
                "opens_episode"
            ),
            coalesce("has_alerted", is_frequent).alias("is_frequent"),
        )
        .withColumn("episode", count_if("opens_episode").over(by_channel))
    )


def _build_alerts(crossings: DataFrame, limits: Limits) -> DataFrame:
    """Build an alert from the first `is_frequent` crossing of each episode.

    The crossing count at that point is always exactly `MIN_CROSSINGS`.
    """
    by_channel = _event_time_window("robot_id", "session", "channel")
    return (
        crossings.filter("is_frequent")
        .withColumn("alerted_episode", lag("episode", default=-1).over(by_channel))
        .filter(
            (col("episode") != col("alerted_episode")) & col("has_alerted").isNull()
        )
        .select(
            "msg_id",
            "ts",
            "robot_id",
            "run_id",
            "channel",
            "current_value",
            switch("channel", limits).cast("double").alias("critical_threshold"),
            lit(LEAD_TIME_S).alias("lead_time_s"),
            lit(MIN_CROSSINGS).alias("n_crossings"),
        )
    )


def _sliced_crossings(telemetry: DataFrame, limits: Limits) -> DataFrame:
    return _TIMELINE.cut(
        mask_non_crossings(telemetry.filter(has_robot_id_and_timestamp()), limits)
    )


def _prune_messages(messages: DataFrame) -> DataFrame:
    """Keep only the messages that can affect an alert, fewer than 20 per robot and minute.

    A time slice is no longer than the counting window, so only its first crossing can start an
    episode, only its first `MIN_CROSSINGS` can alert, and only its last few can count towards a
    later alert. Its first and last messages are kept to detect gaps between slices and to
    propagate `run_id`.
    """
    by_slice = _TIMELINE.within_slice
    keep_conditions = [
        lag("ts").over(by_slice).isNull(),
        lead("ts").over(by_slice).isNull(),
    ]
    for channel in CHANNEL_NAMES:
        rank = count(channel).over(rows_through_current(by_slice))
        reverse_rank = count(channel).over(rows_unbounded(by_slice)) - rank + 1
        is_head_or_tail = (rank <= MIN_CROSSINGS) | (reverse_rank < MIN_CROSSINGS)
        keep_conditions.append(col(channel).isNotNull() & is_head_or_tail)
    return messages.withColumns(
        {
            "previous_ts": lag("ts").over(by_slice),
            "run_id": last("run_id", ignorenulls=True).over(
                rows_through_current(by_slice)
            ),
            "is_decisive": any_of(keep_conditions),
        }
    ).filter("is_decisive")
