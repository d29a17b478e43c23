"""Small streaming jobs that route messages to tables for downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from aislewatch.channels import DEFAULT_LIMITS, Limits
from aislewatch.operators.alerts import Route, matches_route
from aislewatch.operators.health import build_fleet_state, health_alerts
from aislewatch.operators.messages import VALID, decode, with_telemetry_verdict
from aislewatch.sources.tables import append_batch
from aislewatch.streaming.runner import StreamRunner
from aislewatch.vocabulary import Topic

# These outputs are used to stop robots, so they need a short trigger interval.
URGENT_TRIGGER_INTERVAL = "2 seconds"


def start_health_fanout(
    telemetry: DataFrame,
    output_dir: str,
    runner: StreamRunner,
    limits: Limits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Append every message to `fleet_state`, and hard limit violations to `health_alerts`."""

    def write_states(batch_df: DataFrame, label: str) -> None:
        append_batch(
            build_fleet_state(batch_df, limits), label, f"{output_dir}/fleet_state"
        )

    def write_alerts(batch_df: DataFrame, label: str) -> None:
        append_batch(
            health_alerts(batch_df, limits), label, f"{output_dir}/health_alerts"
        )

    return runner.start(
        "health",
        telemetry,
        write_states,
        write_alerts,
        interval=URGENT_TRIGGER_INTERVAL,
    )


def start_alert_routing(
    alerts: DataFrame, output_dir: str, runner: StreamRunner
) -> list[StreamingQuery]:
    """Start an independent query per route that appends its alerts to a table of the same name."""
    return [
        runner.start(
            route,
            alerts.filter(matches_route(route)),
            partial(append_batch, table_dir=f"{output_dir}/{route}"),
            interval=URGENT_TRIGGER_INTERVAL,
        )
        for route in Route
    ]


def start_validation(
    messages: DataFrame, output_dir: str, runner: StreamRunner
) -> StreamingQuery:
    """Append decoded valid telemetry to `clean`, and raw invalid messages to `quarantine`."""
    is_valid = col("verdict") == VALID

    def write_clean(batch_df: DataFrame, label: str) -> None:
        decoded_df = decode(batch_df.filter(is_valid), Topic.TELEMETRY)
        append_batch(decoded_df, label, f"{output_dir}/clean")

    def write_quarantine(batch_df: DataFrame, label: str) -> None:
        append_batch(batch_df.filter(~is_valid), label, f"{output_dir}/quarantine")

    validated_df = with_telemetry_verdict(messages)
    return runner.start("validation", validated_df, write_clean, write_quarantine)
