"""Queries for the isolation forest, which flags health anomalies that fixed thresholds miss."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.jobs import forest_training
from aislewatch.operators import evaluation, nominal
from aislewatch.primitives.staging import scratch_folder
from aislewatch.sources.tables import read_table

_SCORE_COLUMNS = ["msg_id", "scored", "score", "if_anomaly"]


def nominal_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a baseline of healthy readings, one per telemetry message."""
    return nominal.generate_nominal_samples(
        read_table(spark, data_dir, "telemetry").select("msg_id")
    )


def forest_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the configured samples, then score them with the saved model."""
    model_dir = scratch_folder(spark, "model")
    forest_training.train_from_config(spark, data_dir, model_dir)
    samples = forest_training.generate_samples_from_config(spark, data_dir)
    return forest_training.load_forest(spark, model_dir).score(samples).drop("scored")


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every message with the forest trained on the configured nominal behaviour."""
    return _scored_telemetry(spark, data_dir).select(_SCORE_COLUMNS)


def forest_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every message with a forest retrained on the fleet's fault-free history."""
    forest = forest_training.train_from_history(
        spark, data_dir, scratch_folder(spark, "model")
    )
    return forest.score(read_table(spark, data_dir, "telemetry")).select(_SCORE_COLUMNS)


def forest_vs_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fixed-threshold detections with the forest's additional detections, by fault type."""
    faults = read_table(spark, data_dir, "injected_faults")
    return evaluation.forest_vs_thresholds(_scored_telemetry(spark, data_dir), faults)


def _scored_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    forest = forest_training.load_or_train_forest(
        spark, data_dir, scratch_folder(spark, "model")
    )
    return forest.score(read_table(spark, data_dir, "telemetry"))
