"""Rank robots by failure risk using stored forecasts and live pre-alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    format_string,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from aislewatch.functions.columns import global_max
from aislewatch.functions.numeric import finite, round_half_up
from aislewatch.primitives.ranking import with_row_number
from aislewatch.vocabulary import AlertType

LIVE_PREALERT_MS = 120_000
HIGH_RISK_BELOW_S = 300
MID_RISK_BELOW_S = 900

_RISK_KEYS = ["robot_id", "channel"]
_FORECAST_COLUMNS = ["current_value", "critical_threshold", "lead_time_s"]


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest forecast per robot and channel whose `run_id` is the current run or null."""
    current_run = (
        predictions.orderBy(desc("predicted_at_ts"), asc_nulls_last("run_id"))
        .limit(1)
        .select("run_id")
        .scalar()
    )
    recency_window = Window.partitionBy(*_RISK_KEYS).orderBy(
        desc("predicted_at_ts"),
        "lead_time_s",
        "predicted_crossing_ts",
        "current_value",
        "critical_threshold",
        "model",
    )
    return (
        predictions.filter(col("run_id").isNull() | (col("run_id") == current_run))
        .withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") == 1)
        .select(
            *_RISK_KEYS,
            *_FORECAST_COLUMNS,
            "predicted_crossing_ts",
            "predicted_at_ts",
            "model",
        )
    )


def risk_board(predictions: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Rank robots and channels by lead time. A live pre-alert overrides the stored forecast."""
    offline = latest_predictions(predictions).withColumn("origin", lit("offline"))
    live_cutoff_ts = global_max(anomalies, col("received_ts") - LIVE_PREALERT_MS)
    live = (
        anomalies.filter(col("type") == AlertType.PREALERT)
        .filter(col("received_ts") >= live_cutoff_ts)
        .dropna(subset=_RISK_KEYS)
        .withColumn("origin", lit("live"))
    )
    # A stored forecast has a null `received_ts`, so it sorts below every pre-alert.
    latest = max_by(
        struct("origin", *_FORECAST_COLUMNS), struct("received_ts", "msg_id")
    )
    lead_time = col("lead_time_s")
    board = (
        offline.unionByName(live, allowMissingColumns=True)
        .groupBy(*_RISK_KEYS)
        .agg(latest.alias("newest"))
        .select(*_RISK_KEYS, "newest.*")
        .withColumn("lead_time_s", finite(lead_time))
        .withColumns(
            {"risk": risk_band(lead_time), "lead_label": format_lead_time(lead_time)}
        )
    )
    return with_row_number(
        board, "board_rank", [lead_time.asc_nulls_last(), *_RISK_KEYS]
    )


def risk_band(lead_time_s: Column) -> Column:
    return (
        when(lead_time_s < HIGH_RISK_BELOW_S, "high")
        .when(lead_time_s < MID_RISK_BELOW_S, "mid")
        .when(lead_time_s.isNotNull(), "low")
    )


def format_lead_time(lead_time_s: Column) -> Column:
    """Format a lead time for display: `45s`, `12min`, `1.5h`, or a dash if it is null."""
    hours = round_half_up(lead_time_s / 360) / 10
    return (
        when(lead_time_s.isNull(), "-")
        .when(lead_time_s < 60, format_string("%ds", round_half_up(lead_time_s)))
        .when(
            lead_time_s < 3600, format_string("%dmin", round_half_up(lead_time_s / 60))
        )
        .otherwise(format_string("%.1fh", hours))
    )
