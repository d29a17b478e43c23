"""Predefined summary queries over the history tables."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.operators import congestion, overviews
from aislewatch.sources.tables import read_table, read_tables


def telemetry_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide message and robot counts, mean motor current and the busiest robot."""
    return overviews.telemetry_overview(read_table(spark, data_dir, "telemetry"))


def robot_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each robot's mean motor temperature over its full history."""
    return overviews.robot_avg_temp(read_table(spark, data_dir, "telemetry"))


def approx_distinct_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct robots that reported, per hour and overall."""
    return overviews.approx_distinct_robots(read_table(spark, data_dir, "telemetry"))


def low_battery_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent readings with the battery below 20 percent."""
    return overviews.low_battery_latest(read_table(spark, data_dir, "telemetry"))


def anomaly_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts by type, with the affected robots and health alert reasons."""
    return overviews.anomaly_counts_by_type(read_table(spark, data_dir, "anomalies"))


def temp_alerts_per_robot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank robots by their number of overheating alerts."""
    return overviews.temp_alerts_per_robot(read_table(spark, data_dir, "anomalies"))


def deadlocks_per_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored deadlock alerts per lane, with the lane's capacity, to find bottlenecks."""
    return congestion.deadlocks_per_edge(
        *read_tables(spark, data_dir, "anomalies", "graph_edges")
    )


def fault_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize injected fault counts and durations by type, and flag the most frequent type."""
    return overviews.fault_overview(read_table(spark, data_dir, "injected_faults"))


def faults_with_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each faulty robot's fault count and mean motor temperature."""
    return overviews.faults_with_temp(
        *read_tables(spark, data_dir, "injected_faults", "telemetry")
    )


def thermal_fault_plateaus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the injected heat ramps with their plateau temperatures."""
    return overviews.thermal_fault_plateaus(
        read_table(spark, data_dir, "injected_faults")
    )


def prediction_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored forecasts by channel: affected robots, urgent cases and minimum lead time."""
    return overviews.prediction_overview(read_table(spark, data_dir, "predictions"))
