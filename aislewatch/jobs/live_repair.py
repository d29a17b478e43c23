"""Streaming job that issues repair commands in response to incoming telemetry."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, struct
from pyspark.sql.streaming import StreamingQuery

from aislewatch.channels import DEFAULT_LIMITS, Limits
from aislewatch.functions.columns import is_true
from aislewatch.functions.robots import is_real_robot
from aislewatch.operators.alerts import Route
from aislewatch.operators.fleet import STALE_AFTER_MS
from aislewatch.operators.health import is_unhealthy
from aislewatch.operators.missions import RUN_ROBOT_KEYS
from aislewatch.operators.repair import DECISION_SCHEMA, decide_repairs
from aislewatch.primitives.staging import materialize
from aislewatch.session import union_all
from aislewatch.sources.tables import append_batch, read_parquet, read_table
from aislewatch.streaming.detectors import PREALERT_COLUMNS, detect_prealerts_in_window
from aislewatch.streaming.runner import StreamRunner
from aislewatch.streaming.time_order import (
    WindowConsumer,
    Source,
    EventTimeWindow,
    follow_in_time_order,
)

DECISION_INTERVAL = "5 seconds"


def start_repair_loop(
    telemetry: Source,
    actions_dir: str,
    setups_dir: str,
    commands_dir: str,
    runner: StreamRunner,
    limits: Limits = DEFAULT_LIMITS,
) -> list[StreamingQuery]:
    """Append a `DECISION_SCHEMA` row to `commands_dir` per actionable health alert or pre-alert.

    Missions are assigned only to reserve robots whose latest message, in any run, is recent and
    healthy. Late messages use their arrival time as event time. Like pre-alerts, decisions wait
    for late messages, since an earlier alert would change them.

    The `operator_actions` table in `actions_dir` and the `experiments` table in `setups_dir` are
    reloaded for every window.
    """

    def process_window(window: EventTimeWindow) -> None:
        spark = window.messages.sparkSession
        window = replace(window, messages=window.messages.filter(is_real_robot()))
        actions = read_table(spark, actions_dir, "operator_actions", missing_ok=True)
        previous_decisions = window.recall("decisions", DECISION_SCHEMA)
        decisions = decide_repairs(
            _detect_alerts(window, limits),
            actions.filter(col("action_ts") < window.end),
            read_table(spark, setups_dir, "experiments"),
            reports=_build_health_reports(window, limits),
            earlier=previous_decisions,
        )
        append_batch(decisions, window.label, commands_dir)
        # A retry may see newer actions and decide differently, so the first write is authoritative.
        committed = read_parquet(
            spark, f"{commands_dir}/{window.label}", DECISION_SCHEMA
        )
        window.remember(
            "decisions",
            _get_active_decisions(_union_with_previous(committed, previous_decisions)),
        )

    consumer = WindowConsumer("repair", process_window, DECISION_INTERVAL)
    return follow_in_time_order(telemetry, PREALERT_COLUMNS, [consumer], runner)


def _detect_alerts(window: EventTimeWindow, limits: Limits) -> DataFrame:
    alerts_by_decision = {
        Route.REPAIR: detect_prealerts_in_window(window, limits).withColumnRenamed(
            "ts", "event_ts"
        ),
        Route.FREEZE: window.messages.filter(is_unhealthy(limits)),
    }
    columns = [*RUN_ROBOT_KEYS, "event_ts", "msg_id"]
    return materialize(
        union_all(
            alerts.select(*columns, lit(decision).alias("decision"))
            for decision, alerts in alerts_by_decision.items()
        )
    )


def _build_health_reports(window: EventTimeWindow, limits: Limits) -> DataFrame:
    """Return a health report per message in the window, plus the reports carried over in state.

    Saves each robot's latest non-stale report to state for the next window.
    """
    is_healthy = ~is_true(is_unhealthy(limits))
    reports = window.messages.select(
        "robot_id", "event_ts", "msg_id", is_healthy.alias("is_healthy")
    )
    reports = _union_with_previous(reports, window.recall("reports", reports.schema))
    recent = reports.filter(col("event_ts") >= window.end - STALE_AFTER_MS)
    latest = recent.groupBy("robot_id").agg(
        F.max(struct(*reports.columns[1:])).alias("latest")
    )
    window.remember("reports", latest.select("robot_id", "latest.*"))
    return reports


def _get_active_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision per run and robot, plus any that assigned a reserve robot."""
    robot_window = Window.partitionBy(*RUN_ROBOT_KEYS).orderBy("event_ts", "msg_id")
    flagged = decisions.withColumn(
        "is_last", lead("msg_id").over(robot_window).isNull()
    )
    return flagged.filter(col("is_last") | col("reserve_id").isNotNull()).drop(
        "is_last"
    )


def _union_with_previous(df: DataFrame, previous: DataFrame | None) -> DataFrame:
    return df if previous is None else df.unionByName(previous)
