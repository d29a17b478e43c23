"""Queries that evaluate the system's accuracy, latency and throughput."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.jobs.reports import run_effectiveness_report, run_efficiency_report
from aislewatch.operators import evaluation
from aislewatch.primitives.staging import scratch_folder
from aislewatch.sources.tables import read_tables


def detection_per_robot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each robot's stored alerts with its ground truth."""
    return evaluation.detection_per_robot(*_read_evaluation_tables(spark, data_dir))


def detection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the stored health alerts and pre-alerts for each run."""
    return evaluation.detection_scores(*_read_evaluation_tables(spark, data_dir))


def scores_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether health detection degrades as load tests add robots."""
    return evaluation.scores_by_load(*_read_evaluation_tables(spark, data_dir))


def onset_alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each fault's onset to the arrival of a health alert."""
    faults, anomalies = read_tables(spark, data_dir, "injected_faults", "anomalies")
    return evaluation.onset_alert_latency(faults, anomalies)


def dispatch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each pre-alert until the robot heads for repair, for real robots."""
    telemetry, experiments = read_tables(spark, data_dir, "telemetry", "experiments")
    return evaluation.dispatch_latency(telemetry, experiments)


def throughput_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's achieved message rate with its target."""
    return evaluation.throughput_by_run(
        *read_tables(spark, data_dir, "telemetry", "experiments")
    )


def effectiveness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how well detectors, forecasts and LLM-generated SQL match the ground truth."""
    report_dir = scratch_folder(spark, "reports")
    return run_effectiveness_report(spark, data_dir, report_dir, "effectiveness")


def efficiency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize throughput, alert latency, detection under load and dispatch latency."""
    return run_efficiency_report(
        spark, data_dir, scratch_folder(spark, "reports"), "efficiency"
    )


def _read_evaluation_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "experiments", "anomalies", "injected_faults")
