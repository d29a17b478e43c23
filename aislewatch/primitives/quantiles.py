"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task's memory. This module uses
a histogram to find the bin containing each target rank, then processes only those bins. Sparse
bins are sorted; the others are subdivided until the value at the rank is known. This usually takes
two passes over the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    isnull,
    log1p,
    row_number,
    signum,
    when,
)

from aislewatch.primitives.staging import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
)
from aislewatch.primitives.timeline import rows_unbounded, rows_through_current

# The first histogram has logarithmic bins about 1.5% wide; fewer than 100,000 cover all doubles.
COARSE_BINS_PER_E_FOLD = 64
FINE_BINS = 4096

# A bin of up to this many values is resolved by sorting it in one task.
MAX_SORTED_VALUES = 1_000_000

# Up to this mean bin size, there are too few duplicates for pre-aggregation to reduce the shuffle.
SPARSE_BIN_VALUES = 256


def exact_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute `n_values` and the named quantiles of `value` per key, using linear interpolation.

    Keys must be non-null and values finite.
    """
    values = values.select(*keys, "value")
    positions = {name: p * (col("n_values") - 1) for name, p in probabilities.items()}
    ranks = [
        round_func(pos) for pos in positions.values() for round_func in (floor, ceil)
    ]

    window = Window.partitionBy(*keys).orderBy("low")
    bins = (
        values.groupBy(*keys, _coarse_bin("value"))
        .agg(*_bin_aggregates())
        .withColumn("n_values", F.sum("size").over(rows_unbounded(window)))
        .withColumn("first_rank", _preceding_value_count(window))
        .withColumn("rank", explode(array_distinct(array(*ranks))))
    )
    rank_values = _resolve(values, materialize(_find_rank_bins(bins, keys)), keys)

    def get_value_at(rank: Column) -> Column:
        return F.max(when(col("rank") == rank, col("found")))

    def interpolate_quantile(position: Column) -> Column:
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return rank_values.groupBy(*keys, "n_values").agg(
        *[
            interpolate_quantile(position).alias(name)
            for name, position in positions.items()
        ]
    )


def _resolve(values: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `targets` plus, for each unresolved rank, a row with its value in `found`."""
    is_unresolved = isnull("found")
    is_oversized = col("size") > MAX_SORTED_VALUES
    stats = targets.filter(is_unresolved).agg(
        count("*"), count_if(is_oversized), avg("size")
    )
    n_unresolved, n_oversized, mean_size = stats.first()
    rank_values = targets
    # Refinement shuffles the bin counts twice, plus all values if the targets can't be broadcast.
    if n_unresolved > n_oversized and (
        mean_size <= SPARSE_BIN_VALUES or n_unresolved > MAX_BROADCAST_ROWS
    ):
        resolved = materialize(
            _select_ranks_by_sorting(
                values, targets, is_unresolved & ~is_oversized, keys
            )
        )
        rank_values = rank_values.unionByName(resolved, allowMissingColumns=True)
        targets = targets.filter(is_unresolved & is_oversized)
        n_unresolved = n_oversized
        values = (
            _filter_unresolved_keys(values, targets, keys) if n_unresolved else values
        )
    while n_unresolved:
        targets = materialize(
            _refine_bins(values, targets.filter(is_unresolved), n_unresolved, keys)
        )
        rank_values = rank_values.unionByName(targets)
        n_unresolved = targets.filter(is_unresolved).count()
    return rank_values


def _select_ranks_by_sorting(
    values: DataFrame, targets: DataFrame, wanted: Column, keys: Sequence[str]
) -> DataFrame:
    """Compute `found` for targets matching `wanted` by sorting, with one shuffle of raw values."""
    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    target_ranks = targets.filter(wanted).select("*", _coarse_bin("low"))
    return (
        _filter_candidate_values(values, targets, wanted, keys)
        .withColumn("place", row_number().over(bin_window) - 1)
        .join(target_ranks.hint("merge"), [*keys, "bin"])
        .filter(col("first_rank") + col("place") == col("rank"))
        .select(*keys, "n_values", "rank", col("value").alias("found"))
    )


def _filter_candidate_values(
    values: DataFrame, targets: DataFrame, wanted: Column, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the values in the same `bin` as a target matching `wanted`.

    Only keys holding at least `1 / MAX_BROADCAST_ROWS` of all values are filtered, so the lookup
    is always small enough to broadcast. Other keys keep all their values.
    """
    target_bins = collect_set(when(wanted, _coarse_bin("low"))).alias("wanted_bins")
    bins_by_key = materialize(targets.groupBy(*keys, "n_values").agg(target_bins))
    min_group_size = bins_by_key.agg(F.sum("n_values")).first()[0] / MAX_BROADCAST_ROWS
    large_groups = bins_by_key.filter(col("n_values") >= min_group_size)
    return (
        values.select("*", _coarse_bin("value"))
        .join(broadcast(large_groups), list(keys), "left")
        .filter(isnull("wanted_bins") | array_contains("wanted_bins", col("bin")))
        .select(*keys, "bin", "value")
    )


def _filter_unresolved_keys(
    values: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `values` by the keys in `targets`, using `isin` to allow predicate pushdown.

    There are few such keys, since each has over `MAX_SORTED_VALUES` values in a single bin.
    """
    unresolved_keys = targets.agg(
        *[collect_set(key).alias(key) for key in keys]
    ).first()
    for key in keys:
        values = values.filter(col(key).isin(unresolved_keys[key]))
    return values


def _refine_bins(
    values: DataFrame, targets: DataFrame, n_targets: int, keys: Sequence[str]
) -> DataFrame:
    """Subdivide each target's bin and keep the sub-bin that contains its rank."""
    value = col("value")
    low = col("low")
    high = col("high")
    finer_bin = when(col("size") <= MAX_SORTED_VALUES, value).otherwise(
        floor((value - low) / (high - low) * FINE_BINS)
    )
    lookup = broadcast_if_small(targets.select("*", _coarse_bin("low")), n_targets)
    window = Window.partitionBy(*keys, "rank").orderBy("low")
    bins = (
        values.select("*", _coarse_bin("value"))
        .join(lookup, [*keys, "bin"])
        .filter(value.between(low, high))
        .groupBy(*keys, "n_values", "rank", "first_rank", finer_bin.alias("finer_bin"))
        .agg(*_bin_aggregates())
        .withColumn("first_rank", col("first_rank") + _preceding_value_count(window))
    )
    return _find_rank_bins(bins, keys)


def _coarse_bin(value: str) -> Column:
    return floor(signum(value) * log1p(F.abs(value)) * COARSE_BINS_PER_E_FOLD).alias(
        "bin"
    )


def _bin_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _preceding_value_count(window: WindowSpec) -> Column:
    return F.sum("size").over(rows_through_current(window)) - col("size")


def _find_rank_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one bin per key and rank, setting `found` if the bin's bounds determine the value."""
    offset = col("rank") - col("first_rank")
    last_offset = col("size") - 1
    low, high = col("low"), col("high")
    rank_value = when((offset == 0) | (low == high), low).when(
        offset == last_offset, high
    )
    return bins.filter(offset.between(0, last_offset)).select(
        *keys,
        "n_values",
        "rank",
        "first_rank",
        "size",
        "low",
        "high",
        rank_value.alias("found"),
    )
