"""Stateful streaming detectors that run the batch operators over consecutive event-time windows.

Together, the windows produce the same alerts as a batch run over all on-time messages. Each detector
keeps a few rows of state per robot and evicts the state of robots that stop reporting.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_millis

from aislewatch.channels import CHANNEL_NAMES, DEFAULT_LIMITS, Limits
from aislewatch.functions.numeric import floor_to
from aislewatch.operators import congestion, livelock, prealert
from aislewatch.operators.congestion import DEADLOCK_SLIDE_MS, DEADLOCK_WINDOW_MS
from aislewatch.operators.site import Site
from aislewatch.streaming.runner import Write
from aislewatch.streaming.time_order import WindowConsumer, EventTimeWindow

MAX_DEADLOCK_LATENESS_MS = 20_000

# Input columns for each detector.
_MESSAGE_METADATA_COLUMNS = ("msg_id", "received_ts", "ts", "robot_id", "run_id")
DEADLOCK_COLUMNS = (*_MESSAGE_METADATA_COLUMNS, "task_state", "current_edge")
LIVELOCK_COLUMNS = (*DEADLOCK_COLUMNS, "goal_node", "x", "y")
PREALERT_COLUMNS = (*_MESSAGE_METADATA_COLUMNS, *CHANNEL_NAMES)


def deadlock_detector(publish: Write) -> WindowConsumer:
    handler = _make_alert_handler(deadlocks_in, publish)
    return WindowConsumer("deadlock", handler, max_lateness_ms=MAX_DEADLOCK_LATENESS_MS)


def livelock_detector(publish: Write, site: Site) -> WindowConsumer:
    return WindowConsumer(
        "livelock",
        _make_alert_handler(
            lambda span: detect_livelocks_in_window(span, site), publish
        ),
    )


def prealert_detector(
    publish: Write, limits: Limits = DEFAULT_LIMITS
) -> WindowConsumer:
    return WindowConsumer(
        "prealert",
        _make_alert_handler(
            lambda span: detect_prealerts_in_window(span, limits), publish
        ),
    )


def deadlocks_in(span: EventTimeWindow) -> DataFrame:
    """Detect deadlocks in the sliding windows that end within `span`.

    Blocked robots in sliding windows that are still open are saved as state.
    """
    slide_start = floor_to("ts", DEADLOCK_SLIDE_MS).alias("ts")
    blocked_df = span.on_time.filter(congestion.is_blocked())
    blocked_df = blocked_df.select(
        slide_start, "robot_id", "run_id", "task_state", "current_edge"
    )
    if (state_df := span.recall("blocked", blocked_df.schema)) is not None:
        blocked_df = blocked_df.union(state_df)
    span.remember(
        "blocked",
        blocked_df.filter(col("ts") > span.end - DEADLOCK_WINDOW_MS).distinct(),
    )
    window_end = unix_millis("window_end")
    return congestion.detect_deadlocks(blocked_df).filter(
        (window_end > span.start) & (window_end <= span.end)
    )


def detect_livelocks_in_window(span: EventTimeWindow, site: Site) -> DataFrame:
    state_df = span.recall("sessions", livelock.STATE_SCHEMA)
    if span.is_last:
        return livelock.detect_livelocks(span.on_time, site, state_df)
    alerts_df, state_df = livelock.detect_livelocks_with_state(
        span.on_time, site, state_df, span.end
    )
    span.remember("sessions", state_df)
    return alerts_df


def detect_prealerts_in_window(
    span: EventTimeWindow, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    state_df = span.recall("episodes", prealert.MEMORY)
    if span.is_last:
        return prealert.detect_prealerts(span.on_time, limits, state_df)
    alerts_df, state_df = prealert.detect_prealerts_with_state(
        span.on_time, limits, state_df, span.end
    )
    span.remember("episodes", state_df)
    return alerts_df


def _make_alert_handler(
    detect: Callable[[EventTimeWindow], DataFrame], publish: Write
) -> Callable[[EventTimeWindow], None]:
    return lambda span: publish(detect(span), span.label)
