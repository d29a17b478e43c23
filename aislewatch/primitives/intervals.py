"""Point-in-interval range joins using time buckets.

Joining on the key alone would compare every row of a high-volume robot with all of its intervals,
so a time bucket is added to the join key. Longer intervals use wider buckets, which limits each
interval to about `MAX_BUCKETS` copies regardless of its duration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from aislewatch.primitives.staging import broadcast_if_small, materialize
from aislewatch.primitives.timeline import rows_before_current, rows_through_current

MAX_BUCKETS = 64

# From one minute up to a width at which a few dozen buckets span the range of a long.
BUCKET_WIDTHS_MS = tuple(60_000 * MAX_BUCKETS**level for level in range(8))


def with_covering_intervals(
    df: DataFrame, intervals: DataFrame, keys: Sequence[str], *, merge: bool = False
) -> DataFrame:
    """Add a `covering` array of the intervals with the same key and `start_ts <= ts <= end_ts`.

    The array is sorted and never null; its structs hold all non-key interval columns.
    Nulls never match. With `merge`, overlapping intervals that are equal in all other columns
    are merged first, which keeps the arrays short when many intervals overlap.
    """
    value_columns = [name for name in intervals.columns if name not in keys]
    exploded = _explode_to_buckets(intervals.dropna(subset=list(keys)))
    bucket_keys = ["width", *keys, "bucket"]
    buckets = materialize(
        (_merge_overlapping_intervals(exploded, bucket_keys) if merge else exploded)
        .groupBy(bucket_keys)
        .agg(sort_array(collect_list(struct(*value_columns))).alias("nearby"))
    )
    # Collects one row per width in use, usually only the first of `BUCKET_WIDTHS_MS`.
    levels = buckets.groupBy("width").agg(F.sum(size("nearby"))).collect()

    matched = df.withColumn("covering", array())
    for width, n_entries in sorted(levels) or [(BUCKET_WIDTHS_MS[0], 0)]:
        level_buckets = buckets.filter(col("width") == width).drop("width")
        covering = F.filter("nearby", lambda x: col("ts").between(x.start_ts, x.end_ts))
        matched = (
            matched.withColumn("bucket", _bucket("ts", lit(width)))
            .join(
                broadcast_if_small(level_buckets, n_entries), [*keys, "bucket"], "left"
            )
            .withColumn("covering", concat("covering", coalesce(covering, array())))
            .select(*df.columns, "covering")
        )
    return (
        matched.withColumn("covering", sort_array("covering"))
        if len(levels) > 1
        else matched
    )


def _bucket(time_col: str, width: Column) -> Column:
    return floor(col(time_col) / width)


def _explode_to_buckets(intervals: DataFrame) -> DataFrame:
    duration = col("end_ts").cast("double") - col("start_ts")
    widths = [
        when(duration <= float(width * MAX_BUCKETS), width)
        for width in BUCKET_WIDTHS_MS
    ]
    buckets = sequence(
        _bucket("start_ts", col("width")), _bucket("end_ts", col("width"))
    )
    return (
        intervals.filter(col("start_ts") <= col("end_ts"))
        .withColumn("width", coalesce(*widths, lit(BUCKET_WIDTHS_MS[-1])))
        .withColumn("bucket", explode(buckets))
    )


def _merge_overlapping_intervals(
    intervals: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    group_keys = [
        name for name in intervals.columns if name not in ("start_ts", "end_ts")
    ]
    window = Window.partitionBy(*group_keys).orderBy("start_ts", "end_ts")
    is_after_gap = col("start_ts") > F.max("end_ts").over(rows_before_current(window))
    return (
        intervals.repartition(*bucket_keys)
        .withColumn("after_gap", is_after_gap)
        .withColumn("island", count_if("after_gap").over(rows_through_current(window)))
        .groupBy(*group_keys, "island")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
    )
