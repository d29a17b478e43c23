"""Fleet operations queries: current state, alerts and the resulting repair decisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aislewatch.jobs.consumers import start_alert_routing
from aislewatch.jobs.fleet_store import FleetStateStore
from aislewatch.jobs.live_repair import start_repair_loop
from aislewatch.jobs.rebuilds import decide_repairs
from aislewatch.jobs.site_setup import load_site
from aislewatch.operators import alerts, fleet, missions, motion, repair
from aislewatch.primitives.staging import scratch_folder
from aislewatch.session import union_all
from aislewatch.sources.tables import (
    read_parquet,
    read_recent_telemetry,
    read_table,
    read_tables,
    stream_table,
)
from aislewatch.sources.topics import recorded_topics
from aislewatch.streaming.runner import run_to_end


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every robot that is still reporting."""
    recent = read_recent_telemetry(spark, data_dir, fleet.STALE_AFTER_MS)
    return fleet.fleet_snapshot(recent, read_table(spark, data_dir, "operator_actions"))


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each real robot as in repair, back in reserve, broken down, reserve or in service."""
    experiments = read_table(spark, data_dir, "experiments")
    return fleet.fleet_status(fleet_snapshot(spark, data_dir), experiments)


def fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count real and synthetic robots per run, and how many of them are still reporting."""
    return fleet.fleet_counts(read_table(spark, data_dir, "telemetry"))


def fleet_state_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the fleet_state stream and return the resulting table of current robot states."""
    store = FleetStateStore(scratch_folder(spark, "fleet"), actions_dir=data_dir)
    run_to_end(
        spark,
        lambda runner: [store.start(spark, recorded_topics(spark, data_dir), runner)],
    )
    return store.read(spark)


def reserve_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's robots without a mission, in dispatch order."""
    return missions.reserve_robots(read_table(spark, data_dir, "experiments"))


def pose_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each robot's pose to just before its next message using dead reckoning."""
    return motion.extrapolate_poses(read_table(spark, data_dir, "telemetry"))


def task_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported task state with the state derived from goal, motion and position."""
    telemetry = read_table(spark, data_dir, "telemetry")
    return motion.audit_task_states(telemetry, load_site(spark, data_dir))


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lanes and robots with an active deadlock or livelock alert."""
    return alerts.active_alerts(read_table(spark, data_dir, "anomalies"))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most recent deadlock, livelock and pre-alert events."""
    return alerts.recent_alerts(read_table(spark, data_dir, "anomalies"))


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the alert stream and return the alerts delivered to each consumer."""
    stream = stream_table(spark, data_dir, "anomalies")
    output_dir = scratch_folder(spark, "routes")
    run_to_end(spark, lambda runner: start_alert_routing(stream, output_dir, runner))
    delivered = union_all(
        read_parquet(spark, f"{output_dir}/{route}", stream.schema).withColumn(
            "route", lit(route)
        )
        for route in alerts.Route
    )
    return delivered.select("msg_id", "route", "type", "robot_id", "run_id")


def repair_control_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freeze and repair commands triggered by alerts, with the assigned reserves."""
    return decide_repairs(spark, data_dir, scratch_folder(spark, "commands"))


def live_repair_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commands of the streaming repair loop, which uses healthy, reporting reserves."""
    read_stream = partial(stream_table, spark, data_dir, "telemetry")
    output_dir = scratch_folder(spark, "commands")
    run_to_end(
        spark, partial(start_repair_loop, read_stream, data_dir, data_dir, output_dir)
    )
    return read_parquet(spark, output_dir, repair.DECISION_SCHEMA)


def return_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the destination of each robot that an operator returns to service."""
    return repair.return_commands(
        *read_tables(spark, data_dir, "operator_actions", "experiments")
    )
