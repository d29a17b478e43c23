"""Resample health readings into regular time series and fit linear trends.

Readings are aggregated per bucket before any shuffle. After that, each robot has one row per five
seconds regardless of its message rate, and is processed in one-hour slices. Rows are unpivoted by
channel only after the slices are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    try_divide,
    when,
)

from aislewatch.channels import CHANNEL_NAMES, unpivot_channels
from aislewatch.functions.columns import switch
from aislewatch.functions.numeric import finite, floor_to, seconds_between, snap_to_zero
from aislewatch.functions.robots import has_robot_id_and_timestamp
from aislewatch.primitives.timeline import SLICE_COLUMN, Timeline, rows_before_current

BUCKET_MS = 5_000
MAX_FILLED_GAP_MS = 300_000
MIN_POINTS = 12
SERIES_SLICE_MS = 3_600_000

_RUN_ROBOT_KEYS = ["run_id", "robot_id"]
SERIES_KEYS = [*_RUN_ROBOT_KEYS, "channel"]


def resample(telemetry: DataFrame) -> DataFrame:
    """Return each series' mean per bucket, filling short gaps by linear interpolation."""
    n_readings = when(col("point_ts") == col("bucket_ts"), col("n_readings")).otherwise(
        0
    )
    return series_points(telemetry).select(
        *SERIES_KEYS,
        col("point_ts").alias("bucket_ts"),
        "value",
        n_readings.alias("n_readings"),
    )


def channel_trends(telemetry: DataFrame) -> DataFrame:
    """Return the least-squares fit and endpoint slope of each series with at least `MIN_POINTS`."""
    metrics = ["slope_per_s", "intercept", "endpoint_slope_per_min"]
    return (
        moments(series_points(telemetry), SERIES_KEYS, origin=SLICE_COLUMN)
        .withColumn(
            "series_start", F.min("first_ts").over(Window.partitionBy(*SERIES_KEYS))
        )
        .transform(merge_moments, SERIES_KEYS, origin=SLICE_COLUMN, to="series_start")
        .transform(fit_lines, origin="series_start")
        .select(
            *SERIES_KEYS,
            "n_points",
            *[snap_to_zero(name).alias(name) for name in metrics],
        )
    )


def series_points(
    telemetry: DataFrame, max_gap_ms: int = MAX_FILLED_GAP_MS
) -> DataFrame:
    """Return a `point_ts` and `value` for each bucket that has readings or lies in a short gap."""
    timeline = Timeline(
        _RUN_ROBOT_KEYS, "bucket_ts", slice_width=max(SERIES_SLICE_MS, max_gap_ms)
    )
    totals = timeline.cut(
        telemetry.filter(has_robot_id_and_timestamp())
        .groupBy(*_RUN_ROBOT_KEYS, bucket_start())
        .agg(*reading_totals())
    )
    overlapping = timeline.overlap(totals, timeline.in_last(max_gap_ms), step=1)
    return fill_gaps(
        timeline.own_rows(_bucket_means_with_previous(overlapping)), max_gap_ms
    )


def bucket_start() -> Column:
    return floor_to("ts", BUCKET_MS).alias("bucket_ts")


def reading_totals() -> list[Column]:
    """Build one aggregate per channel with the `total` and `n_readings` of its finite readings."""
    return [
        struct(
            F.sum(finite(name)).alias("total"), count(finite(name)).alias("n_readings")
        ).alias(name)
        for name in CHANNEL_NAMES
    ]


def by_channel(buckets: DataFrame, required: str = "total") -> DataFrame:
    """Unpivot the per-channel structs into rows, dropping those whose `required` field is null."""
    unpivoted = unpivot_channels(buckets, "readings")
    return (
        unpivoted.select("*", "readings.*").drop("readings").filter(isnotnull(required))
    )


def with_previous_bucket(
    means: DataFrame, keys: Sequence[str] = SERIES_KEYS, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Add `previous_ts` and `previous_value` from the preceding bucket in the same slice.

    If several series share a row, each uses one of the `prefixes` for these columns and for its
    own `bucket_ts` and `value`, which are null where it has no readings.
    """
    preceding = rows_before_current(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy("bucket_ts")
    )
    return means.withColumns(
        {
            prefix + name: last(prefix + source, ignorenulls=True).over(preceding)
            for prefix in prefixes
            for name, source in (
                ("previous_ts", "bucket_ts"),
                ("previous_value", "value"),
            )
        }
    )


def fill_gaps(means: DataFrame, max_gap_ms: int) -> DataFrame:
    """Explode buckets into (`point_ts`, `value`) points, interpolating gaps up to `max_gap_ms`."""
    point_ts = col("point_ts")
    end = col("bucket_ts")
    start = col("previous_ts")
    value = col("value")
    previous_value = col("previous_value")
    first_point_ts = when(end - start <= max_gap_ms, start + BUCKET_MS).otherwise(end)
    interpolated = previous_value + (value - previous_value) * (
        (point_ts - start) / (end - start)
    )
    return means.withColumn(
        "point_ts", explode(sequence(first_point_ts, end, lit(BUCKET_MS)))
    ).withColumn("value", when(point_ts == end, value).otherwise(interpolated))


def moments(points: DataFrame, keys: Sequence[str], *, origin: str) -> DataFrame:
    """Compute the sufficient statistics for linear regression per key and `origin`.

    Times are measured in seconds from `origin`, a timestamp near the points, to preserve
    floating-point precision in the sums.
    """
    point_ts = col("point_ts")
    value = col("value")
    seconds = seconds_between(origin, point_ts)
    return points.groupBy(*keys, origin).agg(
        count("*").alias("n_points"),
        F.min(point_ts).alias("first_ts"),
        F.max(point_ts).alias("last_ts"),
        min_by(value, point_ts).alias("first_value"),
        max_by(value, point_ts).alias("last_value"),
        avg(seconds).alias("mean_s"),
        avg(value).alias("mean_value"),
        regr_sxx(value, seconds).alias("sxx"),
        regr_sxy(value, seconds).alias("sxy"),
    )


def merge_moments(
    parts: DataFrame, keys: Sequence[str], *, origin: str, to: str
) -> DataFrame:
    """Rebase partial `moments` from `origin` to `to` and merge them per key and new origin."""
    weight = col("n_points")
    value = col("mean_value")
    seconds = col("mean_s") + seconds_between(to, origin)
    n = F.sum(weight)
    total_s = F.sum(weight * seconds)
    total_value = F.sum(weight * value)
    return parts.groupBy(*keys, to).agg(
        n.alias("n_points"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        min_by("first_value", "first_ts").alias("first_value"),
        max_by("last_value", "last_ts").alias("last_value"),
        (total_s / n).alias("mean_s"),
        (total_value / n).alias("mean_value"),
        (F.sum(col("sxx") + weight * seconds * seconds) - total_s * total_s / n).alias(
            "sxx"
        ),
        (
            F.sum(col("sxy") + weight * seconds * value) - total_s * total_value / n
        ).alias("sxy"),
    )


def fit_lines(sums: DataFrame, *, origin: str) -> DataFrame:
    """Fit a least-squares line to each row of `moments` with at least `MIN_POINTS` points.

    `intercept` is the fitted value at the first point.
    """
    slope = try_divide("sxy", "sxx")
    first_to_mean_s = col("mean_s") - seconds_between(origin, "first_ts")
    value_delta = col("last_value") - col("first_value")
    minutes = seconds_between("first_ts", "last_ts") / 60
    return sums.filter(col("n_points") >= MIN_POINTS).withColumns(
        {
            "slope_per_s": slope,
            "intercept": col("mean_value") - slope * first_to_mean_s,
            "endpoint_slope_per_min": try_divide(value_delta, minutes),
        }
    )


def _bucket_means_with_previous(totals: DataFrame) -> DataFrame:
    """Return each series' buckets with their `n_readings`, mean `value` and previous bucket.

    Channels are shuffled and sorted in wide format as flat columns, which take half the bytes of
    structs or one row per channel.
    """
    fields = ["value", "previous_ts", "previous_value"]
    means, timestamps, structs = {}, {}, {}
    for name in CHANNEL_NAMES:
        means[f"{name}_value"] = try_divide(f"{name}.total", f"{name}.n_readings")
        means[f"{name}_n_readings"] = col(f"{name}.n_readings")
        timestamps[f"{name}_bucket_ts"] = when(
            isnotnull(f"{name}_value"), col("bucket_ts")
        )
        structs[name] = struct(
            *[col(f"{name}_{field}").alias(field) for field in fields]
        )
    n_readings = switch(
        "channel", {name: col(f"{name}_n_readings") for name in CHANNEL_NAMES}
    )
    return (
        totals.withColumns(means)
        .repartition(*_RUN_ROBOT_KEYS, SLICE_COLUMN)
        .withColumns(timestamps)
        .transform(
            with_previous_bucket,
            _RUN_ROBOT_KEYS,
            [f"{name}_" for name in CHANNEL_NAMES],
        )
        .withColumns(structs)
        .transform(by_channel, "value")
        .select(
            *SERIES_KEYS,
            SLICE_COLUMN,
            "bucket_ts",
            *fields,
            n_readings.alias("n_readings"),
        )
    )
