"""Streaming detection job that derives fleet state and all four alert types from raw telemetry."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, unix_millis, xxhash64
from pyspark.sql.streaming import StreamingQuery

from aislewatch.channels import CHANNEL_NAMES, Limits
from aislewatch.jobs.forest_training import load_or_train_forest
from aislewatch.jobs.site_setup import load_site
from aislewatch.operators.alerts import with_alert_type
from aislewatch.operators.forest import IsolationForest
from aislewatch.operators.health import build_fleet_state, health_alerts
from aislewatch.operators.messages import decode, encode, encode_alerts
from aislewatch.operators.site import Site
from aislewatch.session import run_concurrently
from aislewatch.sources.config_files import get_active_limits, read_config_files
from aislewatch.sources.topics import Topics
from aislewatch.streaming import detectors
from aislewatch.streaming.runner import StreamRunner, Write
from aislewatch.streaming.time_order import follow_in_time_order
from aislewatch.vocabulary import AlertType, Topic


@dataclass(frozen=True)
class TriggerIntervals:
    """The micro-batch trigger interval for each detector."""

    health: str = "2 seconds"
    deadlock: str = "10 seconds"
    livelock: str = "10 seconds"
    prealert: str = "5 seconds"


@dataclass(frozen=True)
class DetectionJob:
    """Runs the detectors with a site map, limits and model that are fixed for the job's lifetime."""

    site: Site
    limits: Limits
    forest: IsolationForest

    @classmethod
    def load(
        cls, spark: SparkSession, config_dir: str, model_dir: str
    ) -> "DetectionJob":
        """Load the configuration and health model, training the model if none has been saved."""
        loaders = [
            lambda: load_site(spark, config_dir).frozen(),
            lambda: get_active_limits(read_config_files(spark, config_dir)),
            lambda: load_or_train_forest(spark, config_dir, model_dir),
        ]
        return cls(*run_concurrently(spark, loaders))

    def start(
        self,
        spark: SparkSession,
        source: Topics,
        output: Topics,
        runner: StreamRunner,
        intervals: TriggerIntervals = TriggerIntervals(),
    ) -> list[StreamingQuery]:
        """Start the detection queries, decoding and scoring each message only once.

        Fleet state and health alerts are published immediately. The other detectors wait to process
        messages in event-time order.
        """

        def read_scored_telemetry(bounded: bool) -> DataFrame:
            raw_df = source.subscribe(spark, Topic.TELEMETRY, bounded=bounded)
            return self.forest.score(decode(raw_df, Topic.TELEMETRY))

        def make_alert_writer(alert_type: AlertType) -> Write:
            return partial(_publish_alerts, output, alert_type)

        stateful_detectors = [
            detectors.deadlock_detector(make_alert_writer(AlertType.DEADLOCK)),
            detectors.livelock_detector(
                make_alert_writer(AlertType.LIVELOCK), self.site
            ),
            detectors.prealert_detector(
                make_alert_writer(AlertType.PREALERT), self.limits
            ),
        ]
        return follow_in_time_order(
            read_scored_telemetry,
            (*detectors.LIVELOCK_COLUMNS, *CHANNEL_NAMES),
            [
                replace(d, interval=getattr(intervals, d.name))
                for d in stateful_detectors
            ],
            runner,
            partial(self._publish_fleet_state, output),
            partial(self._publish_health_alerts, output),
            interval=intervals.health,
        )

    def _publish_fleet_state(
        self, output: Topics, scored_df: DataFrame, label: str
    ) -> None:
        states = _with_received_ts(
            build_fleet_state(scored_df, self.limits, with_model=True)
        )
        output.publish(encode(states, col("robot_id")), Topic.FLEET_STATE, label)

    def _publish_health_alerts(
        self, output: Topics, scored_df: DataFrame, label: str
    ) -> None:
        alerts = health_alerts(scored_df, self.limits, with_model=True)
        _publish_alerts(output, AlertType.HEALTH, alerts, label)


def _publish_alerts(
    output: Topics, alert_type: AlertType, alerts: DataFrame, label: str
) -> None:
    """Publish alerts with the source message ID as `raised_by` and a content hash as `msg_id`."""
    payload_df = with_alert_type(alerts, alert_type).withColumnRenamed(
        "msg_id", "raised_by"
    )
    if alert_type == AlertType.DEADLOCK:
        payload_df = payload_df.withColumn("robot_id", lit(None).cast("string"))
    messages = encode_alerts(
        _with_received_ts(
            payload_df.withColumn("msg_id", xxhash64(*payload_df.columns))
        )
    )
    output.publish(messages, Topic.ANOMALIES, label)


def _with_received_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("received_ts", unix_millis(current_timestamp()))
