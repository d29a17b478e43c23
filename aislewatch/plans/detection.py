"""Batch and streaming queries that run the four detectors on the stored telemetry."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    to_timestamp,
    unix_millis,
)

from aislewatch import schemas
from aislewatch.functions.columns import switch, with_fixed
from aislewatch.functions.json_text import parse_json
from aislewatch.jobs.consumers import start_health_fanout
from aislewatch.jobs.detection import DetectionJob
from aislewatch.jobs.rebuilds import backfill_anomalies
from aislewatch.jobs.site_setup import load_site
from aislewatch.operators import congestion, health, livelock, prealert
from aislewatch.primitives.staging import scratch_folder
from aislewatch.sources.tables import (
    append_batch,
    read_parquet,
    read_table,
    read_tables,
    stream_table,
)
from aislewatch.sources.topics import FolderTopics, recorded_topics
from aislewatch.streaming import detectors
from aislewatch.streaming.runner import Write, run_to_end
from aislewatch.streaming.time_order import WindowConsumer, follow_in_time_order
from aislewatch.vocabulary import AlertType, Topic


def health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert, with its reasons, for every reading that breaches a hard threshold."""
    return health.health_alerts(read_table(spark, data_dir, "telemetry"))


def deadlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lanes on which two or more robots were blocked at about the same time."""
    return congestion.detect_deadlocks(read_table(spark, data_dir, "telemetry"))


def livelocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect robots that kept moving for a minute without getting closer to their goal."""
    return livelock.detect_livelocks(
        read_table(spark, data_dir, "telemetry"), load_site(spark, data_dir)
    )


def prealerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pre-alert per episode of three soft-threshold breaches on a channel in a minute."""
    return prealert.detect_prealerts(read_table(spark, data_dir, "telemetry"))


def crossing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's soft-threshold breaches over the trailing minute for every message."""
    return prealert.crossing_counts(read_table(spark, data_dir, "telemetry"))


def edge_over_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the number of robots on a lane exceeded its capacity."""
    return congestion.edges_over_capacity(
        *read_tables(spark, data_dir, "telemetry", "graph_edges")
    )


def anomaly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history of all four alert types from the stored telemetry."""
    return backfill_anomalies(
        spark, data_dir, data_dir, scratch_folder(spark, "backfill")
    )


def health_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan the telemetry stream out to fleet state and health alerts, and return the fleet state."""
    telemetry = stream_table(spark, data_dir, "telemetry")
    output_dir = scratch_folder(spark, "health")
    run_to_end(
        spark, lambda runner: [start_health_fanout(telemetry, output_dir, runner)]
    )
    schema = schemas.record(schemas.record(msg_id=schemas.LONG), schemas.FLEET_STATE)
    return read_parquet(spark, f"{output_dir}/fleet_state", schema)


def deadlock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deadlock detection with 20 seconds of allowed lateness."""
    return _run_streaming_detector(
        spark, data_dir, detectors.DEADLOCK_COLUMNS, detectors.deadlock_detector
    )


def livelock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming livelock detection with 30 seconds of allowed lateness."""
    detector = partial(detectors.livelock_detector, site=load_site(spark, data_dir))
    return _run_streaming_detector(
        spark, data_dir, detectors.LIVELOCK_COLUMNS, detector
    )


def prealert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming pre-alert detection with 30 seconds of allowed lateness."""
    return _run_streaming_detector(
        spark, data_dir, detectors.PREALERT_COLUMNS, detectors.prealert_detector
    )


def detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's alerts for raw telemetry, excluding isolation-forest-only alerts."""
    job = DetectionJob.load(spark, data_dir, scratch_folder(spark, "model"))
    source = recorded_topics(spark, data_dir)
    sink = FolderTopics(scratch_folder(spark, "topics"))
    run_to_end(spark, partial(job.start, spark, source, sink))

    parsed_alert = parse_json(
        "payload", schemas.record(schemas.ALERT_SCHEMA, raised_by=schemas.LONG)
    )
    alerts = with_fixed(sink.read(spark, Topic.ANOMALIES), alert=parsed_alert).select(
        "alert.*"
    )
    channels = {
        AlertType.HEALTH: col("threshold_reasons"),
        AlertType.PREALERT: array("channel"),
    }
    return alerts.filter(~array_size("threshold_reasons").eqNullSafe(0)).select(
        "type",
        col("raised_by").alias("msg_id"),
        "robot_id",
        coalesce("ts", unix_millis(to_timestamp("window_end"))).alias("alert_ts"),
        switch("type", channels).alias("channels"),
        "current_edge",
        "robots",
    )


def _run_streaming_detector(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    detector: Callable[[Write], WindowConsumer],
) -> DataFrame:
    """Stream the stored telemetry through a detector and return all alerts it publishes."""
    read_stream = partial(stream_table, spark, data_dir, "telemetry")
    output_dir = scratch_folder(spark, "alerts")
    consumer = detector(partial(append_batch, table_dir=output_dir))
    run_to_end(spark, partial(follow_in_time_order, read_stream, columns, [consumer]))
    return spark.read.parquet(output_dir, recursiveFileLookup=True)
