"""Queries for health channel trends and failure forecasts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewatch import schemas
from aislewatch.jobs.forecasting import run_failure_forecast, start_forecast_loop
from aislewatch.operators import forecast, risk, trends
from aislewatch.primitives.staging import scratch_folder
from aislewatch.sources.tables import (
    read_parquet,
    read_table,
    read_tables,
    stream_table,
)
from aislewatch.streaming.runner import run_to_end


def resample_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the irregular health readings into gap-free 5-second series."""
    return trends.resample(read_table(spark, data_dir, "telemetry"))


def channel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each robot's temperature, current and battery in each run."""
    return trends.channel_trends(read_table(spark, data_dir, "telemetry"))


def failure_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each robot in the current run will reach a critical level."""
    return run_failure_forecast(spark, data_dir, scratch_folder(spark, "predictions"))


def forecast_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every 20 seconds over the telemetry stream and return the accumulated predictions."""
    read_stream = partial(stream_table, spark, data_dir, "telemetry")
    output_dir = scratch_folder(spark, "predictions")
    run_to_end(spark, partial(start_forecast_loop, read_stream, output_dir))
    return read_parquet(spark, output_dir, schemas.TABLE_SCHEMAS["predictions"])


def lead_time_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecasts over the full history against the times channels became critical."""
    return forecast.backtest_forecasts(read_table(spark, data_dir, "telemetry"))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored forecast for each robot and channel in the current run."""
    return risk.latest_predictions(read_table(spark, data_dir, "predictions"))


def risk_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay live pre-alerts on the latest forecasts and rank the result by lead time."""
    return risk.risk_board(*read_tables(spark, data_dir, "predictions", "anomalies"))
