"""Recalibrate hard limits from historical data. The detection job loads them on its next start."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aislewatch.channels import CHANNELS, DEFAULT_LIMITS
from aislewatch.operators.calibration import (
    MIN_FALSE_POSITIVES,
    calibrate,
    compare_limits,
)
from aislewatch.session import create_local_df
from aislewatch.sources.config_files import (
    ConfigKind,
    get_active_limits,
    read_documents,
)
from aislewatch.sources.storage import Storage
from aislewatch.sources.tables import read_tables


def run_calibration(
    spark: SparkSession,
    history_dir: str,
    thresholds_path: str,
    min_false_positives: int = MIN_FALSE_POSITIVES,
) -> DataFrame:
    """Calibrate the limits, overwrite `thresholds_path`, and return the result for each channel."""
    history_tables = read_tables(
        spark, history_dir, "telemetry", "anomalies", "injected_faults", missing_ok=True
    )
    calibration_df = calibrate(*history_tables, min_false_positives)
    report = {row.channel: row.asDict() for row in calibration_df.collect()}
    thresholds_config = {
        **{
            channel.limit_key: report[channel.name]["new_threshold"]
            for channel in CHANNELS
        },
        "computed_at": datetime.now(UTC).isoformat(),
        "report": report,
    }
    Storage(spark).write_text(thresholds_path, json.dumps(thresholds_config, indent=2))
    return create_local_df(spark, list(report.values()), calibration_df.schema)


def evaluate_thresholds(
    spark: SparkSession, history_dir: str, thresholds_path: str
) -> DataFrame:
    """Compare historical false and true positives under the default and the configured limits."""
    limits = get_active_limits(
        read_documents(spark, thresholds_path, ConfigKind.THRESHOLDS)
    )
    history_tables = read_tables(
        spark, history_dir, "telemetry", "injected_faults", missing_ok=True
    )
    return compare_limits(*history_tables, DEFAULT_LIMITS, limits)
