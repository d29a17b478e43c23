"""Per-stratum minimum covariance determinant (MCD) estimation (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the most concentrated `SUPPORT_FRACTION` of the vectors,
so it is robust to up to 25% outliers. A concentration step (C-step) refits it to the vectors
nearest under the current estimate, which never increases the determinant.

Each stratum is initialised by running C-steps in a single task. A stratum too large for one task is
initialised from a hash-based sample, then refined with distributed C-steps over all its vectors
until convergence.

A floor is added to each variance, because features such as the symbol ratio are exactly zero
in most documents, which would make the covariance singular.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log,
    pmod,
    sqrt,
)

from aislewatch.llm.batches import arrow_schema
from aislewatch.primitives.staging import broadcast_if_small, materialize

SUPPORT_FRACTION = 0.75
VECTORS_PER_TASK = 20_000
RANDOM_STARTS = 8

# Distributed C-steps have converged when the log determinant decreases by less than this.
TOLERANCE = 0.01

# Distributed C-steps rank vectors by logarithmic distance bins, each 1.6% wide.
BINS_PER_LOG_UNIT = 64

ESTIMATES_SCHEMA = "stratum long, centre array<double>, whitening array<double>, log_det double, settled boolean"


def fit_mcd(
    vectors: DataFrame,
    min_stds: Sequence[float],
    vectors_per_task: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Fit one `ESTIMATES_SCHEMA` row per stratum, to be joined back for `squared_distance`.

    `vectors` must have `stratum`, `stratum_size`, a finite `vector` and a row hash, `draw`.
    `min_stds` gives the minimum standard deviation of each coordinate.
    """
    schema = arrow_schema(ESTIMATES_SCHEMA)
    ridge = np.diag(np.square(min_stds))

    def fit_initial(sample: pa.Table) -> pa.Table:
        points = (
            sample["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(min_stds))
        )
        estimate = fast_mcd(points[np.lexsort(points.T)], ridge)
        is_complete = len(points) == sample["stratum_size"][0].as_py()
        return pa.Table.from_pylist(
            [estimate.row(sample["stratum"][0].as_py(), is_complete)], schema
        )

    def refit(bins: pa.Table) -> pa.Table:
        estimate = Estimate.from_bins(
            np.array(bins.sort_by("bin")["moments"].to_pylist()), ridge
        )
        prev_log_det = bins["log_det"][0].as_py()
        converged = (
            prev_log_det is not None and prev_log_det - estimate.log_det < TOLERANCE
        )
        return pa.Table.from_pylist(
            [estimate.row(bins["stratum"][0].as_py(), converged)], schema
        )

    n_subsets = ceil(col("stratum_size") / vectors_per_task)
    samples = vectors.filter(pmod("draw", n_subsets) == 0).groupBy("stratum")
    latest = materialize(samples.applyInArrow(fit_initial, ESTIMATES_SCHEMA))
    n_strata, n_pending = latest.agg(count("*"), count_if(~col("settled"))).first()
    estimates = latest.filter("settled")
    # Reset log_det: a sample's determinant is not comparable with the full stratum's.
    latest = latest.withColumn("log_det", lit(None).cast("double"))
    while n_pending:
        joined = vectors.join(
            broadcast_if_small(latest.filter("not settled"), n_pending), "stratum"
        )
        bins = _moments_by_distance(joined, len(min_stds))
        latest = materialize(
            bins.groupBy("stratum").applyInArrow(refit, ESTIMATES_SCHEMA)
        )
        estimates = estimates.union(latest.filter("settled"))
        n_pending = latest.filter("not settled").count()
    return broadcast_if_small(estimates, n_strata)


def squared_distance(n_dimensions: int, noise: Sequence[Column] = ()) -> Column:
    """Return the squared Mahalanobis distance of `vector`, using the joined estimate columns.

    `noise` gives per-row variances to add to those of the trailing coordinates.
    """
    weights = [
        [f"whitening[{row * n_dimensions + n}]" for n in range(row + 1)]
        for row in range(n_dimensions)
    ]
    whitened = [
        expr(
            " + ".join(f"{w} * (vector[{n}] - centre[{n}])" for n, w in enumerate(row))
        )
        for row in weights
    ]
    # The whitening matrix is triangular, so the noise only affects the trailing coordinates.
    # Whiten those again by Gaussian elimination on their noise-adjusted covariance.
    noisy = range(n_dimensions - len(noise), n_dimensions)
    covariance = {
        (a, b): lit(float(a == b)) for a, b in combinations_with_replacement(noisy, 2)
    }
    for n, variance in zip(noisy, noise):
        for a, b in combinations_with_replacement(range(n, n_dimensions), 2):
            covariance[a, b] += expr(f"{weights[a][n]} * {weights[b][n]}") * variance
    for n in noisy:
        for a in range(n + 1, n_dimensions):
            multiplier = covariance[n, a] / covariance[n, n]
            whitened[a] -= multiplier * whitened[n]
            for b in range(a, n_dimensions):
                covariance[a, b] -= multiplier * covariance[n, b]
        whitened[n] /= sqrt(covariance[n, n])
    return sum(F.pow(coordinate, 2) for coordinate in whitened)


class Estimate:
    """A location and scatter estimate derived from the mean and covariance of the support."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray, ridge: np.ndarray):
        cholesky = np.linalg.cholesky(
            covariance * _consistency_factor(len(mean)) + ridge
        )
        self.centre = mean
        self.whitening = np.linalg.inv(cholesky)
        self.log_det = 2 * np.log(np.diag(cholesky)).sum()

    @classmethod
    def of(cls, points: np.ndarray, ridge: np.ndarray) -> "Estimate":
        mean = points.mean(axis=0)
        return cls(mean, (points - mean).T @ (points - mean) / len(points), ridge)

    @classmethod
    def from_bins(cls, moments: np.ndarray, ridge: np.ndarray) -> "Estimate":
        """Build an estimate from per-bin moments, sorted by ascending distance.

        The bin at the support boundary is weighted by the fraction of it inside the support.
        """
        bin_counts = moments[:, 0]
        remaining = math.ceil(SUPPORT_FRACTION * bin_counts.sum()) - (
            np.cumsum(bin_counts) - bin_counts
        )
        totals = np.clip(remaining / bin_counts, 0, 1) @ moments
        products = np.zeros((len(ridge) + 1, len(ridge) + 1))
        products[np.triu_indices_from(products)] = totals / totals[0]
        products += np.triu(products, 1).T
        mean = products[0, 1:]
        return cls(mean, products[1:, 1:] - np.outer(mean, mean), ridge)

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        return np.square((points - self.centre) @ self.whitening.T).sum(axis=1)

    def row(self, stratum: int, converged: bool) -> dict:
        return {
            "stratum": stratum,
            "centre": self.centre,
            "whitening": self.whitening.ravel(),
            "log_det": self.log_det,
            "settled": converged,
        }


def fast_mcd(points: np.ndarray, ridge: np.ndarray) -> Estimate:
    """Run two C-steps on each of several initial estimates, then iterate the best to convergence."""
    n_support = math.ceil(SUPPORT_FRACTION * len(points))

    def c_step(estimate: Estimate) -> Estimate:
        nearest = np.argpartition(estimate.squared_distances(points), n_support - 1)[
            :n_support
        ]
        return Estimate.of(points[nearest], ridge)

    median = np.median(points, axis=0)
    initial = [
        Estimate(median, np.diag(np.median(np.square(points - median), axis=0)), ridge)
    ]
    subsets = np.random.default_rng(0).integers(
        len(points), size=(RANDOM_STARTS, len(ridge) + 1)
    )
    initial += [Estimate.of(points[subset], ridge) for subset in subsets]
    best = min(
        (c_step(c_step(estimate)) for estimate in initial), key=lambda x: x.log_det
    )
    while (candidate := c_step(best)).log_det < best.log_det - 1e-9:
        best = candidate
    return best


def chi_square_quantile(z_score: float, dof: int) -> float:
    """Convert a z-score to a chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * (1 - variance + z_score * math.sqrt(variance)) ** 3


def _consistency_factor(dof: int) -> float:
    """Return the ratio of a Gaussian's covariance to that of its central `SUPPORT_FRACTION`."""
    cutoff = chi_square_quantile(NormalDist().inv_cdf(SUPPORT_FRACTION), dof)
    variance = 2 / (9 * (dof + 2))
    cube_root_dist = NormalDist(1 - variance, math.sqrt(variance))
    return SUPPORT_FRACTION / cube_root_dist.cdf(math.cbrt(cutoff / (dof + 2)))


def _moments_by_distance(
    vectors_with_estimates: DataFrame, n_dimensions: int
) -> DataFrame:
    """Sum the pairwise products of `(1, *vector)` per stratum and distance bin."""
    terms = ["1D", *(f"vector[{n}]" for n in range(n_dimensions))]
    products = (f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2))
    distance_bin = floor(log(squared_distance(n_dimensions) + 1e-9) * BINS_PER_LOG_UNIT)
    return vectors_with_estimates.groupBy(
        "stratum", "log_det", distance_bin.alias("bin")
    ).agg(expr(f"array({', '.join(products)})").alias("moments"))
