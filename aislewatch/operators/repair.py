"""Repair workflow: stop broken robots, send failing ones to repair, and reassign their missions."""

import heapq
from collections.abc import Iterator
from enum import IntEnum

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, struct, when

from aislewatch.functions.columns import switch
from aislewatch.functions.numeric import MAX_LONG, floor_to
from aislewatch.functions.robots import is_real_robot
from aislewatch.operators.alerts import Route, matches_route
from aislewatch.operators.fleet import STALE_AFTER_MS
from aislewatch.operators.missions import (
    RUN_ROBOT_KEYS,
    first_tasks,
    robots_without_task,
)
from aislewatch.primitives.asof import look_back
from aislewatch.primitives.staging import materialize
from aislewatch.schemas import LONG, STRING, STRING_ARRAY, record
from aislewatch.session import union_all
from aislewatch.vocabulary import Command

DECISION_SCHEMA = record(
    record(msg_id=LONG, event_ts=LONG, run_id=STRING, robot_id=STRING, decision=STRING),
    record(
        target_node=STRING,
        reserve_id=STRING,
        reserve_goals=STRING_ARRAY,
        reserve_msg_id=LONG,
    ),
)

_ALERT_COLUMNS = [*RUN_ROBOT_KEYS, "event_ts", "msg_id", "decision"]


class _PoolEventType(IntEnum):
    """Types of events that affect a run's pool of reserve robots."""

    BECOMES_FREE = 0
    ENTERS_REPAIR = 1
    RETIRES = 2
    IS_NEEDED = 3
    REPORTS_HEALTHY = 4
    REPORTS_UNHEALTHY = 5


def repair_decisions(
    anomalies: DataFrame, actions: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Apply `decide_repairs` to stored alerts, using `received_ts` as the event time."""
    decision = when(matches_route(Route.FREEZE), Route.FREEZE).otherwise(Route.REPAIR)
    alerts = anomalies.filter(
        matches_route(Route.FREEZE) | matches_route(Route.REPAIR)
    ).withColumns({"event_ts": col("received_ts"), "decision": decision})
    decisions = decide_repairs(alerts, actions, experiments)
    return decisions.withColumnRenamed("event_ts", "received_ts").drop("reserve_msg_id")


def decide_repairs(
    alerts: DataFrame,
    actions: DataFrame,
    experiments: DataFrame,
    *,
    reports: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return one `DECISION_SCHEMA` row for each alert raised for a real robot that is in service.

    A limit violation freezes the robot. A pre-alert sends it to the run's repair node and
    reassigns its mission, if any, to the first available reserve. The robot is then considered in
    repair until an operator returns it to service or decommissions it.

    Args:
        alerts: Alerts with `run_id`, `robot_id`, `event_ts`, `msg_id` and the requested `decision`.
        reports: Robot messages with `event_ts`, `msg_id` and `is_healthy`. If given, a reserve is
            dispatched only if its latest message is recent and healthy.
        earlier: Previous decisions, all made before any of these alerts.
    """
    releases = actions.filter(col("command").isin(*Command) & is_real_robot())
    reserves = robots_without_task(experiments).filter(is_real_robot())
    alerts = alerts.filter(col("run_id").isNotNull() & is_real_robot())
    alerts = alerts.select(*_ALERT_COLUMNS, lit(True).alias("is_new"))
    if earlier is not None:
        alerts = alerts.union(earlier.select(*_ALERT_COLUMNS, lit(False)))
        already_dispatched = earlier.select(
            "run_id", col("reserve_id").alias("robot_id")
        )
        reserves = reserves.join(already_dispatched, RUN_ROBOT_KEYS, "left_anti")

    is_repair = col("decision") == Route.REPAIR
    missions = first_tasks(experiments).withColumn("has_mission", lit(True))
    decisions = materialize(
        _first_alert_per_service_period(alerts, releases)
        .join(experiments.select("run_id", "repair_node"), "run_id")
        .join(missions.drop("list_pos"), RUN_ROBOT_KEYS, "left")
    )
    new_decisions = decisions.filter("is_new")
    requests = new_decisions.filter(is_repair & col("has_mission"))
    dispatched = _dispatch_reserves(reserves, requests, decisions, releases, reports)
    return (
        new_decisions.join(dispatched, "msg_id", "left")
        .withColumn("target_node", when(is_repair, col("repair_node")))
        .withColumn(
            "reserve_goals", when(isnotnull("reserve_id"), col("goal_sequence"))
        )
        .select(DECISION_SCHEMA.names)
    )


def return_commands(actions: DataFrame, experiments: DataFrame) -> DataFrame:
    """Send real robots returned to service to the reserve node, as they no longer have a mission."""
    reserve_nodes = experiments.select(
        "run_id", col("reserve_node").alias("target_node")
    ).dropna()
    return (
        actions.filter((col("command") == Command.RETURN_TO_SERVICE) & is_real_robot())
        .join(reserve_nodes, "run_id")
        .select("action_id", "action_ts", *RUN_ROBOT_KEYS, "target_node")
    )


def _first_alert_per_service_period(
    alerts: DataFrame, releases: DataFrame
) -> DataFrame:
    """Split each robot's run into service periods at its releases and keep each one's first alert.

    If one message raises two alerts, the pre-alert takes precedence.
    """
    alerts_with_period = look_back(
        alerts,
        releases,
        RUN_ROBOT_KEYS,
        probe_time="event_ts",
        fact_time="action_ts",
        spell_start=(F.max, "action_ts"),
    )
    is_freeze = (col("decision") == Route.FREEZE).alias("is_freeze")
    return (
        alerts_with_period.groupBy(*RUN_ROBOT_KEYS, "spell_start")
        .agg(
            F.min(struct("event_ts", "msg_id", is_freeze, "decision", "is_new")).alias(
                "first"
            )
        )
        .select(*RUN_ROBOT_KEYS, "first.*")
    )


def _dispatch_reserves(
    reserves: DataFrame,
    requests: DataFrame,
    repairs: DataFrame,
    releases: DataFrame,
    reports: DataFrame | None,
) -> DataFrame:
    """Return `msg_id`, `reserve_id` and `reserve_msg_id` for each request assigned a reserve.

    Availability depends on all earlier assignments, so each run's events are replayed in order.
    At this stage there is at most one event per robot and service period, plus the reserves'
    reports from just before a request, and the events stream through the task in batches.
    """

    def to_events(
        df: DataFrame, event: Column | _PoolEventType, *order: Column | str
    ) -> DataFrame:
        sort_key = struct(*order).cast("struct<ts: long, is_alert: boolean, id: long>")
        return df.select(
            *RUN_ROBOT_KEYS, sort_key.alias("when"), lit(event).alias("event")
        )

    start_order = (lit(-MAX_LONG), lit(False), lit(0))
    msg_order = ("event_ts", lit(True), "msg_id")
    action_order = ("action_ts", lit(False), "action_id")
    release_event = switch(
        "command",
        {
            Command.RETURN_TO_SERVICE: _PoolEventType.BECOMES_FREE,
            Command.DECOMMISSION: _PoolEventType.RETIRES,
        },
    )
    supply = [
        to_events(reserves, _PoolEventType.BECOMES_FREE, *start_order),
        to_events(repairs, _PoolEventType.ENTERS_REPAIR, *msg_order),
        to_events(releases, release_event, *action_order),
    ]
    needs_reports = reports is not None
    if needs_reports:
        health = when(col("is_healthy"), _PoolEventType.REPORTS_HEALTHY)
        recent_reports = _reports_before_requests(reports, reserves, requests)
        supply.append(
            to_events(
                recent_reports,
                health.otherwise(_PoolEventType.REPORTS_UNHEALTHY),
                *msg_order,
            )
        )
    demand = to_events(requests, _PoolEventType.IS_NEEDED, *msg_order).withColumn(
        "list_pos", lit(-1)
    )
    return (
        union_all(supply)
        .join(reserves.select(*RUN_ROBOT_KEYS, "list_pos"), RUN_ROBOT_KEYS)
        .unionByName(demand)
        .repartition("run_id")
        .sortWithinPartitions("run_id", "when")
        .select("run_id", "event", "when.ts", "when.id", "list_pos", "robot_id")
        .mapInArrow(
            lambda batches: _replay_events(batches, needs_reports),
            "msg_id long, reserve_id string, reserve_msg_id long",
        )
    )


def _reports_before_requests(
    reports: DataFrame, reserves: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each run's reserve reports from the time buckets that may be fresh for a request."""
    period = floor_to("event_ts", STALE_AFTER_MS)
    candidate_period = explode(array(period, period - STALE_AFTER_MS)).alias("period")
    reserve_periods = (
        requests.select("run_id", candidate_period).distinct().join(reserves, "run_id")
    )
    bucketed = reports.select(
        "robot_id", "event_ts", "msg_id", "is_healthy", period.alias("period")
    )
    return bucketed.join(reserve_periods, ["robot_id", "period"])


class _ReservePool:
    """Priority queue of one run's reserve robots, keyed by (position in the fleet, robot id)."""

    def __init__(self, needs_reports: bool):
        self._needs_reports = needs_reports
        self._queue = []
        self._queued = set()
        self._free = set()
        self._gone = set()
        self._healthy_reports = {}

    def record(
        self, event: _PoolEventType, reserve: tuple[int, str], ts: int, msg_id: int
    ) -> None:
        match event:
            case _PoolEventType.BECOMES_FREE:
                self._free.add(reserve)
            case _PoolEventType.ENTERS_REPAIR:
                self._free.discard(reserve)
            case _PoolEventType.RETIRES:
                self._gone.add(reserve)
            case _PoolEventType.REPORTS_HEALTHY:
                self._healthy_reports[reserve] = ts, msg_id
            case _PoolEventType.REPORTS_UNHEALTHY:
                self._healthy_reports.pop(reserve, None)
        if reserve not in self._queued:
            self._queued.add(reserve)
            heapq.heappush(self._queue, reserve)

    def dispatch(self, now_ts: int) -> tuple[str, int | None] | None:
        """Dispatch the first eligible reserve, if any, and return its id and latest message id.

        Ineligible reserves popped from the queue are requeued on their next event.
        """
        while self._queue:
            reserve = heapq.heappop(self._queue)
            self._queued.remove(reserve)
            reported_at, msg_id = self._healthy_reports.get(reserve, (-MAX_LONG, None))
            is_healthy = (
                not self._needs_reports or now_ts - reported_at <= STALE_AFTER_MS
            )
            if is_healthy and reserve in self._free and reserve not in self._gone:
                self._gone.add(reserve)
                return reserve[1], msg_id
        return None


def _replay_events(
    batches: Iterator[pa.RecordBatch], needs_reports: bool
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"msg_id": "int64", "reserve_id": "string", "reserve_msg_id": "int64"}
    )
    current_run, pool = None, None
    for batch in batches:
        dispatched = []
        for run_id, event, ts, msg_id, *reserve in zip(*batch.to_pydict().values()):
            if run_id != current_run:
                current_run = run_id
                pool = _ReservePool(needs_reports)
            if event != _PoolEventType.IS_NEEDED:
                pool.record(event, tuple(reserve), ts, msg_id)
            elif assignment := pool.dispatch(ts):
                dispatched.append((msg_id, *assignment))
        if dispatched:
            yield pa.record_batch(list(zip(*dispatched)), schema=schema)
