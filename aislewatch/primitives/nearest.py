"""Exact 2D nearest-neighbour search, implemented as a join against a grid index.

Each cell stores the candidate features that can be nearest to some point in it. By the triangle
inequality, these are at most one cell diagonal farther from the cell's centre than the closest
feature. The index is built by subdividing cells top-down, with each child pruning its parent's
candidates. A coarse grid covers the whole area, and a fine grid covers the cells near features.
A point is compared only with the candidates of its finest cell. Points outside the grid share one
unpruned candidate list, so their results are also exact.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from aislewatch.functions.columns import let, with_fixed
from aislewatch.functions.numeric import TOLERANCE, is_finite
from aislewatch.primitives.staging import broadcast_if_small, materialize

# The distance from a feature to the point (x, y).
DistanceMetric = Callable[[Column, Column, Column], Column]

# Larger feature sets are split into separately joined shards to bound the candidate list size.
FEATURES_PER_SHARD = 50_000

# Subdivisions per axis at each refinement step, first for the coarse grid and then the fine grid.
_COARSE_SPLITS = (8, 4)
_FINE_SPLITS = (4, 4)
_OFF_GRID = -1


@dataclass(frozen=True)
class _Grid:
    """A square grid of `size` by `size` cells, indexed by `column` and `row`."""

    left: float
    bottom: float
    side: float
    size: int = 1

    @classmethod
    def around(cls, left: float, bottom: float, right: float, top: float) -> "_Grid":
        side = 1.1 * max(right - left, top - bottom, 1.0)
        return cls((left + right - side) / 2, (bottom + top - side) / 2, side)

    @property
    def step(self) -> float:
        return self.side / self.size

    @property
    def diagonal(self) -> float:
        return math.hypot(self.step, self.step)

    def centre(self) -> dict[str, Column]:
        return {
            "x": (col("column") + 0.5) * self.step + self.left,
            "y": (col("row") + 0.5) * self.step + self.bottom,
        }

    def cell_id(self, column: Column, row: Column) -> Column:
        """Return a cell ID that is unique across this grid and coarser ones."""
        return (column + self.size) * self.size + row

    def cell_at(self, x: Column, y: Column) -> Column:
        column = floor((x - self.left) / self.step)
        row = floor((y - self.bottom) / self.step)
        in_bounds = column.between(0, self.size - 1) & row.between(0, self.size - 1)
        return when(in_bounds, self.cell_id(column, row)).otherwise(_OFF_GRID)


class NearestIndex:
    """A spatial index for nearest-neighbour lookups over points or segments.

    `features` needs the columns `id`, `priority`, `x` and `y`, plus `dx` and `dy` for segments and
    any others that the metric reads. Distance ties are broken by lowest priority, then lowest id.
    Set `few_points` to skip the fine grid when there are too few lookups to justify building it.
    """

    def __init__(
        self, features: DataFrame, metric: DistanceMetric, *, few_points: bool = False
    ):
        self._metric = metric
        self._fine_splits = () if few_points else _FINE_SPLITS
        end_coords = {
            axis: col(axis) + (col(f"d{axis}") if f"d{axis}" in features.columns else 0)
            for axis in "xy"
        }
        n_features, *bounds = features.select(
            count("*"),
            *[F.min(least(axis, end)) for axis, end in end_coords.items()],
            *[F.max(greatest(axis, end)) for axis, end in end_coords.items()],
        ).first()
        self._area = _Grid.around(*[bound or 0.0 for bound in bounds])
        self._coarse = replace(self._area, size=math.prod(_COARSE_SPLITS))
        self._fine = replace(self._area, size=math.prod(_COARSE_SPLITS + _FINE_SPLITS))

        n_shards = max(1, math.ceil(n_features / FEATURES_PER_SHARD))
        shard_id = pmod(xxhash64("id"), lit(n_shards))
        self._shards = [
            self._index(features.filter(shard_id == i)) for i in range(n_shards)
        ]

    def with_nearest(
        self, points: DataFrame, wanted: Column | None = None
    ) -> DataFrame:
        """Add a `nearest` struct (`id`, `distance`) to a DataFrame with `x` and `y` columns.

        It is null where the position isn't finite or the optional `wanted` condition isn't met.
        Supports streaming DataFrames.
        """
        x, y = col("x"), col("y")
        is_eligible = is_finite(x) & is_finite(y) & (True if wanted is None else wanted)

        def join_cells(
            df: DataFrame, cells: DataFrame, cell_id: Column, name: str
        ) -> DataFrame:
            return df.withColumn("cell", cell_id).join(
                cells.toDF("cell", name), "cell", "left"
            )

        joined, candidates = points, []
        for shard_id, cells in enumerate(self._shards):
            unmatched, names = is_eligible, []
            for grid in (
                [self._fine, self._coarse] if self._fine_splits else [self._coarse]
            ):
                names.append(f"candidates_{shard_id}_{grid.size}")
                joined = join_cells(
                    joined, cells, when(unmatched, grid.cell_at(x, y)), names[-1]
                )
                unmatched &= isnull(names[-1])
            candidates.append(coalesce(*names))

        def add_distance(feature: Column) -> Column:
            return struct(
                feature.priority.alias("priority"),
                feature.id.alias("id"),
                self._metric(feature, x, y).alias("distance"),
            )

        ties = _filter_near_min_distance(
            transform(concat(*candidates), add_distance), TOLERANCE
        )
        return joined.select(
            *points.columns, when(is_eligible, array_min(ties)).alias("nearest")
        )

    def _index(self, features: DataFrame) -> DataFrame:
        """Build the `cell` to `candidates` lookup for the grids and the off-grid fallback."""
        root = features.select(
            collect_list(struct("*")).alias("candidates"),
            lit(0).alias("column"),
            lit(0).alias("row"),
        )
        cells, grid = root, self._area
        for n_splits in _COARSE_SPLITS:
            cells, grid = self._refine(cells, grid, n_splits)
        cell_coords = col("column").cast("long"), col("row")
        index = cells.select(
            self._coarse.cell_id(*cell_coords).alias("cell"), "candidates"
        )
        if self._fine_splits:
            cells = cells.repartition(
                features.sparkSession.sparkContext.defaultParallelism
            )
            for n_splits in self._fine_splits:
                cells_near_features = cells.filter(col("clearance") <= grid.diagonal)
                cells, grid = self._refine(cells_near_features, grid, n_splits)
            index = index.union(
                cells.select(self._fine.cell_id(*cell_coords), "candidates")
            )
        index = materialize(index.union(root.select(lit(_OFF_GRID), "candidates")))
        (n_entries,) = index.select(F.sum(F.size("candidates"))).first()
        return broadcast_if_small(index, n_entries)

    def _refine(
        self, cells: DataFrame, grid: _Grid, n_splits: int
    ) -> tuple[DataFrame, _Grid]:
        """Subdivide the cells and prune each child's `candidates`.

        `clearance` is the distance from the child's centre to its nearest feature.
        """
        subgrid = replace(grid, size=grid.size * n_splits)
        for axis in ("column", "row"):
            start = col(axis) * n_splits
            cells = cells.withColumn(
                axis, explode(sequence(start, start + n_splits - 1))
            )

        def add_distance(feature: Column) -> Column:
            distance = self._metric(feature, col("x"), col("y"))
            return struct(feature.alias("feature"), distance.alias("distance"))

        candidates = _filter_near_min_distance(
            transform("candidates", add_distance), subgrid.diagonal + 2 * TOLERANCE
        )
        pruned = with_fixed(
            with_fixed(cells, **subgrid.centre()), kept=candidates
        ).select(
            "column",
            "row",
            col("kept.feature").alias("candidates"),
            array_min("kept.distance").alias("clearance"),
        )
        return pruned, subgrid


def _filter_near_min_distance(candidates: Column, tolerance: float) -> Column:
    """Return the candidates whose `distance` is within `tolerance` of the minimum."""
    return let(
        candidates,
        lambda items: let(
            array_min(items.distance) + tolerance,
            lambda max_distance: F.filter(
                items, lambda item: item.distance <= max_distance
            ),
        ),
    )
