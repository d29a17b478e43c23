"""Failure forecasting: predict when a channel's recent trend will reach its critical level."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    signum,
    struct,
    try_divide,
    when,
)

from aislewatch.channels import CHANNELS
from aislewatch.functions.columns import any_of, switch
from aislewatch.functions.numeric import (
    MAX_LONG,
    TOLERANCE,
    ceil_to,
    floor_to,
    seconds_between,
)
from aislewatch.functions.robots import has_robot_id_and_timestamp
from aislewatch.operators import trends
from aislewatch.operators.trends import SERIES_KEYS
from aislewatch.primitives.asof import look_ahead
from aislewatch.primitives.staging import materialize
from aislewatch.primitives.timeline import SLICE_COLUMN, Timeline

LOOKBACK_MS = 300_000
HORIZON_S = 1800
TICK_MS = 20_000

# Points per regression task. A task keeps the sums for all its points in memory, at 1-2 KB each.
MIN_POINTS_PER_TASK = 20_000
MAX_POINTS_PER_TASK = 200_000

# Value of the `model` column in the predictions table.
MODEL_NAME = "regressione lineare (OLS)"

_TICK_TIMELINE = Timeline(
    ["run_id", "robot_id"], "tick", slice_width=trends.SERIES_SLICE_MS
)


def forecast_failures(
    telemetry: DataFrame,
    now_ts: int,
    run_id: str | None,
    lookback_ms: int = LOOKBACK_MS,
) -> DataFrame:
    """Forecast failures as of `now_ts` for one run's robots, or all robots if `run_id` is None."""
    recent = telemetry.filter(col("ts").between(now_ts - lookback_ms, now_ts))
    if run_id is not None:
        recent = recent.filter(col("run_id") == run_id)
    return _predict_threshold_crossings(
        recent.withColumn("run_id", lit(run_id).cast("string"))
        .transform(trends.series_points, lookback_ms)
        .withColumn("predicted_at_ts", lit(now_ts).cast("long"))
        .transform(trends.moments, SERIES_KEYS, origin="predicted_at_ts")
    )


def next_tick() -> Column:
    """Round `ts` up to the first tick whose forecast can include the row."""
    return ceil_to("ts", TICK_MS)


def tick_totals(telemetry: DataFrame) -> DataFrame:
    """Pre-aggregate readings by run, robot, `tick` and bucket as input for `rolling_forecasts`.

    A bucket's totals may span several rows, provided readings with the same `ts` stay together.
    """
    valid_telemetry = telemetry.filter(has_robot_id_and_timestamp())
    grouped = valid_telemetry.groupBy(
        "run_id", "robot_id", next_tick().alias("tick"), trends.bucket_start()
    )
    return grouped.agg(*trends.reading_totals())


def rolling_forecasts(
    totals: DataFrame, start_ts: int = -MAX_LONG, end_ts: int = MAX_LONG
) -> DataFrame:
    """Compute each run's forecasts at each of its ticks in [`start_ts`, `end_ts`).

    A run's ticks are those present in its `tick_totals`.

    Each hourly slice of a series is resampled once, together with the preceding lookback window. A
    point contributes to every tick whose lookback window contains its source readings. Points with
    the same tick range are partially aggregated, then merged per tick, without another shuffle.

    Eagerly scans `totals` to choose the number of partitions.
    """
    sliced = _TICK_TIMELINE.overlap(
        _TICK_TIMELINE.cut(totals), _TICK_TIMELINE.in_last(LOOKBACK_MS), step=1
    )
    buckets = _bucket_means_as_of_ticks(
        sliced.repartition(
            _estimate_num_partitions(totals), *_TICK_TIMELINE.keys, SLICE_COLUMN
        )
    )
    observed_ts = when(col("point_ts") == col("bucket_ts"), col("bucket_ts"))
    expiry_tick = floor_to(
        observed_ts.otherwise(col("previous_ts")) + LOOKBACK_MS, TICK_MS
    )
    last_tick_of_slice = col(SLICE_COLUMN) + (_TICK_TIMELINE.slice_width - TICK_MS)
    min_tick = ceil_to(lit(start_ts), TICK_MS)
    max_tick = floor_to(lit(end_ts - 1), TICK_MS)
    tick_range = sequence("first_tick", "last_tick", lit(TICK_MS))
    partial_moments = (
        trends.fill_gaps(buckets, LOOKBACK_MS)
        .withColumn("first_tick", greatest("first_tick", SLICE_COLUMN, min_tick))
        .withColumn(
            "last_tick", least("last_tick", expiry_tick, last_tick_of_slice, max_tick)
        )
        .filter(col("first_tick") <= col("last_tick"))
        .transform(
            trends.moments,
            [*SERIES_KEYS, SLICE_COLUMN, "last_tick"],
            origin="first_tick",
        )
        .withColumn("predicted_at_ts", explode(tick_range))
    )
    moments = trends.merge_moments(
        partial_moments,
        [*SERIES_KEYS, SLICE_COLUMN],
        origin="first_tick",
        to="predicted_at_ts",
    )
    totals_in_range = totals.filter(col("tick").between(min_tick, max_tick))
    schedule = totals_in_range.select(col("run_id").alias("due_run"), "tick").distinct()
    join_condition = col("run_id").eqNullSafe(col("due_run")) & (
        col("predicted_at_ts") == col("tick")
    )
    return _predict_threshold_crossings(moments).join(
        schedule, join_condition, "left_semi"
    )


def backtest_forecasts(telemetry: DataFrame) -> DataFrame:
    """Replay all forecasts over historical telemetry and compare with the actual time to failure.

    A positive `error_s` means that the channel became critical sooner than forecast.
    """
    valid_telemetry = telemetry.filter(has_robot_id_and_timestamp())
    tick = next_tick().alias("tick")
    forecasts = materialize(
        rolling_forecasts(tick_totals(valid_telemetry)).select(
            *SERIES_KEYS,
            "predicted_at_ts",
            col("lead_time_s").alias("predicted_lead_time_s"),
        )
    )
    critical_channels = array(*[when(c.is_critical(), c.name) for c in CHANNELS])
    failures = (
        valid_telemetry.filter(any_of(channel.is_critical() for channel in CHANNELS))
        .withColumn("channel", explode(critical_channels))
        .filter(col("channel").isNotNull())
        .groupBy(*SERIES_KEYS, tick)
        .agg(F.min("ts").alias("ts"))
    )
    outcomes = look_ahead(
        forecasts,
        failures,
        SERIES_KEYS,
        probe_time=col("predicted_at_ts") + 1,
        fact_time="ts",
        critical_ts=(F.min, "ts"),
    )
    actual_lead_time_s = seconds_between("predicted_at_ts", "critical_ts")
    return outcomes.select(
        *forecasts.columns,
        actual_lead_time_s.alias("actual_lead_time_s"),
        (col("predicted_lead_time_s") - actual_lead_time_s).alias("error_s"),
    )


def _estimate_num_partitions(totals: DataFrame) -> int:
    """Enough tasks to keep each near `MAX_POINTS_PER_TASK` or below, and the cores busy.

    Spark would size them by the shuffled bytes, which filling gaps and serving ticks multiply many
    times over. So what counts is the time that a series covers, and the lookback that outlasts it.
    """
    covered_ms = (F.max("tick") - F.min("tick") + LOOKBACK_MS).alias("covered_ms")
    slices = _TICK_TIMELINE.summarize(_TICK_TIMELINE.cut(totals), covered_ms)
    n_points = (slices.select(F.sum("covered_ms")).first()[0] or 0) // trends.BUCKET_MS
    n_cores = totals.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(n_cores, n_points // MIN_POINTS_PER_TASK)
    return max(1, min_partitions, math.ceil(n_points / MAX_POINTS_PER_TASK))


def _bucket_means_as_of_ticks(totals: DataFrame) -> DataFrame:
    """Compute each bucket's mean `value`, valid from `first_tick` to `last_tick` (null: unbounded).

    A tick at the start of a bucket includes only the readings at that exact timestamp; later ticks
    include the whole bucket.
    """
    bucket_ts = col("bucket_ts")
    mean = col("total") / col("n_readings")
    means = (
        trends.by_channel(totals)
        .groupBy(*SERIES_KEYS, SLICE_COLUMN, "bucket_ts")
        .agg(
            (F.sum("total") / F.sum("n_readings")).alias("value"),
            F.max(when(col("tick") == bucket_ts, mean)).alias("opening_value"),
        )
    )

    def build_snapshot(
        value_column: str, first_tick: Column, last_tick: Column
    ) -> Column:
        return struct(
            col(value_column).alias("value"),
            first_tick.alias("first_tick"),
            last_tick.cast("long").alias("last_tick"),
        )

    snapshots = array(
        build_snapshot("opening_value", bucket_ts, bucket_ts),
        build_snapshot("value", ceil_to(bucket_ts + 1, TICK_MS), lit(None)),
    )
    # Load tests produce many series too short to fit; filter them out before exploding by tick.
    series_window = Window.partitionBy(*SERIES_KEYS, SLICE_COLUMN)
    max_points = (
        F.max(bucket_ts).over(series_window) - F.min(bucket_ts).over(series_window)
    ) / trends.BUCKET_MS + 1
    return (
        trends.with_previous_bucket(means)
        .withColumn("most_points", max_points)
        .filter(col("most_points") >= trends.MIN_POINTS)
        .select(
            *SERIES_KEYS,
            SLICE_COLUMN,
            "bucket_ts",
            "previous_ts",
            "previous_value",
            inline(snapshots),
        )
        .filter(col("value").isNotNull())
    )


def _predict_threshold_crossings(moments: DataFrame) -> DataFrame:
    """Predict critical-level crossings within `HORIZON_S` for sufficiently steep trend lines."""
    critical_level = switch(
        "channel", {channel.name: channel.critical_level for channel in CHANNELS}
    )
    min_slope = switch(
        "channel", {channel.name: channel.min_slope_per_min for channel in CHANNELS}
    )
    failure_direction = signum(min_slope)
    seconds_to_cross = try_divide(critical_level - col("intercept"), col("slope_per_s"))
    # The tolerance stops floating-point error from flooring an exact crossing time 1 ms too low.
    crossing_ts = col("first_ts") + floor((seconds_to_cross + TOLERANCE) * 1000)
    trend_lines = trends.fit_lines(moments, origin="predicted_at_ts")
    return trend_lines.filter(
        (col("endpoint_slope_per_min") * failure_direction >= F.abs(min_slope))
        & (col("slope_per_s") * failure_direction > 0)
        & seconds_to_cross.between(0, HORIZON_S)
    ).select(
        "robot_id",
        "run_id",
        "channel",
        "predicted_at_ts",
        col("last_value").alias("current_value"),
        col("endpoint_slope_per_min").alias("slope_per_min"),
        critical_level.alias("critical_threshold"),
        crossing_ts.alias("predicted_crossing_ts"),
        seconds_between("predicted_at_ts", crossing_ts).alias("lead_time_s"),
        lit(MODEL_NAME).alias("model"),
        "n_points",
    )
