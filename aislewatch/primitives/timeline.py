"""Skew-resistant window functions over each key's history.

`Window.partitionBy("robot_id")` sends all rows of a high-volume robot to a single task. `Timeline`
partitions each key's rows into time slices and evaluates the window per slice. Context from other
slices is passed in as overlap (copies of an adjacent slice's boundary rows) or as a seed (one row
that aggregates all earlier slices). Only a key's slice summaries are processed in a single task,
and their count depends on the time range rather than the row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, col, explode, when

from aislewatch.functions.columns import ColumnOrName, as_column
from aislewatch.functions.numeric import floor_to

SLICE_COLUMN = "slice_start"

# An aggregate function (`F.max`, `F.min` or `F.sum`) and its input column.
RunningAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def rows_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rows_unbounded(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Timeline:
    """Time-sliced windows per key, ordered by a non-null integer `time` and then by `ties`."""

    keys: Sequence[str]
    time: str
    ties: Sequence[ColumnOrName] = ()
    slice_width: int = 60_000

    @property
    def within_slice(self) -> WindowSpec:
        """The ordered window over one slice's rows. The seed row sorts first."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            self.time, *self.ties
        )

    @property
    def across_slices(self) -> WindowSpec:
        """The ordered window over one key's slice summaries."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    @property
    def offset(self) -> Column:
        """A row's time relative to the start of its assigned slice."""
        return col(self.time) - col(SLICE_COLUMN)

    def in_last(self, duration: int) -> Column:
        """Check whether a row is at most `duration` before the end of its slice."""
        return self.offset >= self.slice_width - duration

    def cut(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(SLICE_COLUMN, floor_to(self.time, self.slice_width))

    def overlap(self, sliced: DataFrame, condition: Column, step: int) -> DataFrame:
        """Copy rows matching `condition` to the next (`step=1`) or previous (`step=-1`) slice."""
        current = col(SLICE_COLUMN)
        adjacent = col(SLICE_COLUMN) + step * self.slice_width
        target_slices = when(condition, array(current, adjacent)).otherwise(
            array(current)
        )
        return sliced.withColumn(SLICE_COLUMN, explode(target_slices))

    def summarize(self, sliced: DataFrame, *aggregates: Column) -> DataFrame:
        return sliced.groupBy(*self.keys, SLICE_COLUMN).agg(*aggregates)

    def seed(
        self, sliced: DataFrame, summaries: DataFrame, *values: ColumnOrName
    ) -> DataFrame:
        """Add a seed row to each slice, with `values` evaluated on the slice's summary."""
        seeds = summaries.select(*self.keys, SLICE_COLUMN, *values)
        return sliced.unionByName(seeds, allowMissingColumns=True)

    def own_rows(self, sliced: DataFrame) -> DataFrame:
        """Filter out seed rows and overlap copies."""
        return sliced.filter(floor_to(self.time, self.slice_width) == col(SLICE_COLUMN))

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each named running aggregate, computed per key through the current row.

        `rows` is read twice but shuffled only once.
        """
        inputs = {name: as_column(value) for name, (_, value) in aggregates.items()}
        agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
        seed_window = rows_before_current(self.across_slices)
        row_window = rows_through_current(self.within_slice)

        sliced = self.cut(rows).withColumns(inputs)
        summaries = self.summarize(
            sliced, *[agg.alias(name) for name, agg in agg_exprs.items()]
        )
        seed_values = [
            agg.over(seed_window).alias(name) for name, agg in agg_exprs.items()
        ]
        seeded = self.seed(sliced, summaries, *seed_values)
        result = seeded.withColumns(
            {name: agg.over(row_window) for name, agg in agg_exprs.items()}
        )
        return self.own_rows(result).drop(SLICE_COLUMN)
