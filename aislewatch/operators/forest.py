"""The health model: an isolation forest (Liu, Ting and Zhou, 2008).

Random splits isolate outliers sooner than normal readings, so a short average path length indicates
an anomaly. Spark samples the data and builds the trees in parallel. The model is a table of all
leaves, with at most `N_TREES * SAMPLES_PER_TREE` rows regardless of the training set size, and is
shipped to executors in the scoring UDF's closure.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    pandas_udf,
    percentile_approx,
    row_number,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from aislewatch.channels import CHANNEL_NAMES
from aislewatch.functions.columns import any_of, is_true
from aislewatch.functions.draws import DEFAULT_SEED, SeededRandom
from aislewatch.functions.numeric import finite
from aislewatch.operators.nominal import LIDAR_RANGE_M
from aislewatch.primitives.staging import materialize
from aislewatch.schemas import DOUBLE, INT, STRING_ARRAY, record
from aislewatch.session import create_local_df

N_TREES = 100
SAMPLES_PER_TREE = 256
MAX_DEPTH = 8
CONTAMINATION = 0.02

# `percentile_approx` accuracy: the cutoff's relative rank error is at most 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 100_000

# Values imputed when these features are missing. Channel readings are never imputed.
FEATURE_FILL_VALUES = {"v_lin": 0.0, "min_obstacle_dist": LIDAR_RANGE_M}
FEATURES = (*CHANNEL_NAMES, *FEATURE_FILL_VALUES)

_LEAF_SCHEMA = record(
    tree=INT, low=ArrayType(DOUBLE), high=ArrayType(DOUBLE), path_length=DOUBLE
)
MODEL_SCHEMA = record(_LEAF_SCHEMA, features=STRING_ARRAY, cutoff=DOUBLE)

_UNBOUNDED = np.full(len(FEATURES), np.inf)


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """A trained forest; each array has one entry per leaf, ordered by `tree`.

    A leaf contains the points whose features lie in (`low`, `high`]. Its `path_length` is
    normalized by the expected path length of a training row.
    """

    tree: np.ndarray
    low: np.ndarray
    high: np.ndarray
    path_length: np.ndarray
    features: tuple[str, ...] = FEATURES
    cutoff: float = 1.0

    @classmethod
    def from_table(cls, table: DataFrame) -> "IsolationForest | None":
        leaves = sorted(table.select(MODEL_SCHEMA.names).collect())
        if not leaves:
            return None
        *columns, features, cutoffs = zip(*leaves)
        return cls(*map(np.array, columns), tuple(features[0]), cutoffs[0])

    def to_table(self, spark: SparkSession) -> DataFrame:
        leaves = zip(self.tree, self.low, self.high, self.path_length)
        table = create_local_df(
            spark,
            [dict(zip(_LEAF_SCHEMA.names, leaf)) for leaf in leaves],
            _LEAF_SCHEMA,
        )
        return _with_model_metadata(table, self.features, self.cutoff)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `scored`, a `score` between 0 and 1 and the `if_anomaly` flag. Supports streaming."""

        @pandas_udf("double")
        def anomaly_score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            leaf_finder = _LeafFinder(self)
            for features in batches:
                yield pd.Series(
                    np.exp2(
                        -leaf_finder.mean_path_length(features.to_numpy(dtype=float))
                    )
                )

        score = when(
            is_scorable(), anomaly_score(struct(*map(_impute_feature, self.features)))
        )
        anomaly_flag = is_true(col("score") > self.cutoff).cast("int")
        scored = df.withColumns({"scored": is_scorable(), "score": score})
        return scored.withColumn("if_anomaly", anomaly_flag)


def is_scorable() -> Column:
    return ~any_of(finite(name).isNull() for name in CHANNEL_NAMES)


def train_forest(
    df: DataFrame, key_column: str, seed: int = DEFAULT_SEED
) -> IsolationForest:
    """Train an isolation forest on the scorable rows. `key_column` must be unique.

    The first pass draws a uniform sample just large enough to give each tree a disjoint subsample.
    The second scores all rows and sets the cutoff so that a `CONTAMINATION` fraction is flagged.
    """
    training_rows = df.where(is_scorable())
    pool = materialize(
        training_rows.select(
            SeededRandom(seed, key_column).bits("pool").alias("ticket"),
            *map(_impute_feature, FEATURES),
        )
        .orderBy("ticket")
        .limit(N_TREES * SAMPLES_PER_TREE)
    )
    pool_size = pool.count()
    if pool_size < 2:
        # Too little training data: return a model that scores every row 0.5 and flags none.
        return IsolationForest(
            np.array([0]), -_UNBOUNDED[None], _UNBOUNDED[None], np.array([1.0])
        )

    def fit_tree(group_key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        points = sample[list(FEATURES)].to_numpy()
        rng = np.random.default_rng([seed, *group_key])
        expected_length = _average_path_length(len(points))
        leaves = _build_leaves(points, -_UNBOUNDED, _UNBOUNDED, rng)
        return pd.DataFrame(
            [
                (*group_key, low, high, length / expected_length)
                for low, high, length in leaves
            ]
        )

    leaves = (
        _assign_samples_to_trees(pool, pool_size, seed)
        .groupBy("tree")
        .applyInPandas(fit_tree, _LEAF_SCHEMA)
    )
    forest = IsolationForest.from_table(
        _with_model_metadata(leaves, FEATURES, cutoff=1.0)
    )
    cutoff = percentile_approx("score", 1 - CONTAMINATION, CUTOFF_ACCURACY)
    return replace(forest, cutoff=forest.score(training_rows).select(cutoff).first()[0])


def _impute_feature(name: str) -> Column:
    return coalesce(finite(name), lit(FEATURE_FILL_VALUES.get(name))).alias(name)


def _with_model_metadata(
    leaves: DataFrame, features: tuple[str, ...], cutoff: float
) -> DataFrame:
    return leaves.withColumns({"features": lit(list(features)), "cutoff": lit(cutoff)})


def _assign_samples_to_trees(pool: DataFrame, pool_size: int, seed: int) -> DataFrame:
    """Split the pool into one random subsample per tree, reusing a small pool in new orders."""
    sample_size = min(SAMPLES_PER_TREE, pool_size)
    trees_per_permutation = pool_size // sample_size
    permutation_ids = sequence(
        lit(0), lit(math.ceil(N_TREES / trees_per_permutation) - 1)
    )
    permutation_window = Window.partitionBy("deal").orderBy(
        SeededRandom(seed, "ticket", "deal").bits("shuffle")
    )
    subsample_index = floor((row_number().over(permutation_window) - 1) / sample_size)
    return (
        pool.withColumn("deal", explode(permutation_ids))
        .withColumn("hand", subsample_index)
        .withColumn(
            "tree", (col("deal") * trees_per_permutation + col("hand")).cast("int")
        )
        .where((col("hand") < trees_per_permutation) & (col("tree") < N_TREES))
        .repartition(
            min(N_TREES, pool.sparkSession.sparkContext.defaultParallelism), "tree"
        )
    )


def _build_leaves(
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    rng: np.random.Generator,
    depth: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Isolate points with recursive random splits; yield each leaf's bounds and path length."""
    splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
    if depth == MAX_DEPTH or not splittable_features.size:
        yield low, high, depth + _average_path_length(len(points))
        return
    feature = splittable_features[rng.integers(splittable_features.size)]
    values = points[:, feature]
    feature_mask = np.arange(len(low)) == feature
    # Halve the bounds so that the width of the range cannot overflow to infinity.
    threshold = 2 * rng.uniform(values.min() / 2, values.max() / 2)
    left = points[values <= threshold]
    right = points[values > threshold]
    yield from _build_leaves(
        left, low, np.where(feature_mask, threshold, high), rng, depth + 1
    )
    yield from _build_leaves(
        right, np.where(feature_mask, threshold, low), high, rng, depth + 1
    )


def _average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_points`."""
    return 2 * sum(1 / size for size in range(2, n_points + 1))


class _LeafFinder:
    """Bitmap index that finds a point's leaf in every tree, several times faster than traversal.

    Each leaf maps to one bit, and no two trees share a word. For each feature, a lookup table maps
    value ranges to bitmaps of matching leaves. ANDing a point's bitmaps gives one set bit per tree.
    """

    _WORD_BITS = 64
    _ROWS_THAT_FIT_THE_CPU_CACHE = 256

    def __init__(self, forest: IsolationForest):
        index_in_tree = np.arange(len(forest.tree)) - forest.tree.searchsorted(
            forest.tree
        )
        bit_index = index_in_tree % self._WORD_BITS
        word_index = np.cumsum(bit_index == 0) - 1
        n_words = word_index[-1] + 1
        self._n_trees = len(np.unique(forest.tree))

        # A word with no bits set indexes the zero padding at the end of its row.
        self._path_lengths = np.zeros((n_words, self._WORD_BITS + 1))
        self._path_lengths[word_index, bit_index] = forest.path_length
        self._row_starts = np.arange(n_words) * (self._WORD_BITS + 1)

        self._tables = []
        for low, high in zip(forest.low.T, forest.high.T):
            thresholds = np.union1d(low, high)
            toggle_masks = np.zeros((len(thresholds) + 1, n_words), dtype=np.uint64)
            for bound in (low, high):
                next_bin = thresholds.searchsorted(bound) + 1
                np.bitwise_xor.at(
                    toggle_masks,
                    (next_bin, word_index),
                    1 << bit_index.astype(np.uint64),
                )
            self._tables.append((thresholds, np.bitwise_xor.accumulate(toggle_masks)))

    def mean_path_length(self, points: np.ndarray) -> np.ndarray:
        totals = []
        for chunk in np.array_split(
            points, len(points) // self._ROWS_THAT_FIT_THE_CPU_CACHE + 1
        ):
            leaf_mask = ~np.uint64(0)
            for values, (thresholds, bitmaps) in zip(chunk.T, self._tables):
                leaf_mask &= bitmaps[thresholds.searchsorted(values)]
            bit_index = np.bitwise_count(leaf_mask - 1)
            totals.append(
                self._path_lengths.take(self._row_starts + bit_index).sum(axis=1)
            )
        return np.concatenate(totals) / self._n_trees
