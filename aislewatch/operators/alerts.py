"""Detection, routing and dashboard views for all four alert types."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    inline,
    lit,
    size,
    struct,
    transform,
)

from aislewatch.channels import DEFAULT_LIMITS, Limits
from aislewatch.functions.columns import global_max, switch
from aislewatch.operators.congestion import detect_deadlocks
from aislewatch.operators.health import health_alerts
from aislewatch.operators.livelock import detect_livelocks
from aislewatch.operators.prealert import detect_prealerts
from aislewatch.operators.site import Site
from aislewatch.primitives.ranking import top_rows
from aislewatch.session import union_all
from aislewatch.vocabulary import AlertType

ACTIVE_WINDOW_MS = 8_000
MAX_RECENT_ALERTS = 15

# Health alerts repeat for every message from an unhealthy robot; these types are discrete events.
EVENT_TYPES = (AlertType.DEADLOCK, AlertType.LIVELOCK, AlertType.PREALERT)


class Route(StrEnum):
    FREEZE = "freeze"
    REPAIR = "repair"
    DASHBOARD = "dashboard"


def detect_all(
    telemetry: DataFrame, site: Site, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run all four detectors and union their alerts into one wide table."""
    alert_dfs = [
        with_alert_type(health_alerts(telemetry, limits), AlertType.HEALTH),
        with_alert_type(detect_livelocks(telemetry, site), AlertType.LIVELOCK),
        with_alert_type(detect_deadlocks(telemetry), AlertType.DEADLOCK),
        with_alert_type(detect_prealerts(telemetry, limits), AlertType.PREALERT),
    ]
    return union_all(alert_dfs)


def with_alert_type(alerts: DataFrame, alert_type: AlertType) -> DataFrame:
    """Set `type` to `alert_type` and make it the first column."""
    return alerts.drop("type").select(lit(alert_type).alias("type"), "*")


def matches_route(route: Route) -> Column:
    """Return whether an alert matches `route`. The isolation forest alone never triggers a freeze."""
    alert_type = col("type")
    return {
        Route.FREEZE: (alert_type == AlertType.HEALTH)
        & (size("threshold_reasons") > 0),
        Route.REPAIR: alert_type == AlertType.PREALERT,
        Route.DASHBOARD: alert_type.isin(*EVENT_TYPES),
    }[route]


def active_alerts(anomalies: DataFrame) -> DataFrame:
    """Return the latest active deadlock or livelock alert for each affected lane and robot."""

    def to_subjects(kind: str, ids: Column) -> Column:
        return transform(
            ids,
            lambda id_: struct(
                lit(kind).alias("subject_kind"), id_.alias("subject_id")
            ),
        )

    subjects = switch(
        "type",
        {
            AlertType.DEADLOCK: concat(
                to_subjects("edge", array("current_edge")),
                to_subjects("robot", coalesce("robots", array())),
            ),
            AlertType.LIVELOCK: to_subjects("robot", array("robot_id")),
        },
    )
    cutoff_ts = global_max(anomalies, col("received_ts") - ACTIVE_WINDOW_MS)
    return (
        anomalies.filter(col("received_ts") > cutoff_ts)
        .select(
            inline(subjects), struct("received_ts", "msg_id", "type").alias("alert")
        )
        .filter(col("subject_id").isNotNull())
        .groupBy("subject_kind", "subject_id")
        .agg(F.max("alert").alias("alert"))
        .withColumn("expires_ts", col("alert.received_ts") + ACTIVE_WINDOW_MS)
        .select(
            "subject_kind", "subject_id", "alert.type", "alert.msg_id", "expires_ts"
        )
    )


def recent_alerts(anomalies: DataFrame, limit: int = MAX_RECENT_ALERTS) -> DataFrame:
    """Return the most recent alert events for the dashboard."""
    events = anomalies.filter(matches_route(Route.DASHBOARD)).select(
        "msg_id", "received_ts", "type", "robot_id", "current_edge", "robots", "channel"
    )
    return top_rows(events, "recency", [desc("received_ts"), desc("msg_id")], limit)
