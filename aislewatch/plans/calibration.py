"""Queries for the fleet's nominal ranges and the health thresholds calibrated from them."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.jobs.calibration import run_calibration, evaluate_thresholds
from aislewatch.operators import calibration, ground_truth
from aislewatch.primitives.staging import scratch_folder
from aislewatch.sources import config_files
from aislewatch.sources.tables import read_table, read_tables


def rows_in_fault_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the telemetry sent while a known fault was active."""
    return ground_truth.rows_in_fault_window(
        *_read_telemetry_and_faults(spark, data_dir)
    )


def nominal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each robot's nominal range per channel from its fault-free telemetry."""
    return calibration.nominal_quantiles(*_read_telemetry_and_faults(spark, data_dir))


def approx_nominal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide nominal range per channel in a single pass."""
    return calibration.approx_nominal_quantiles(
        *_read_telemetry_and_faults(spark, data_dir)
    )


def threshold_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether and how far to relax each channel's threshold, given its false positives."""
    return run_calibration(spark, data_dir, _new_thresholds_path(spark))


def calibration_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false positives removed and true positives lost by the recalibrated thresholds."""
    thresholds_path = _new_thresholds_path(spark)
    run_calibration(spark, data_dir, thresholds_path)
    return evaluate_thresholds(spark, data_dir, thresholds_path)


def effective_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thresholds set by each saved thresholds file, and flag the active file."""
    return config_files.effective_thresholds(
        read_table(spark, data_dir, "config_files")
    )


def _read_telemetry_and_faults(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "telemetry", "injected_faults")


def _new_thresholds_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'calibration')}/thresholds.json"
