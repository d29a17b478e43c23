"""Small helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct, transform, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def switch(key: ColumnOrName, cases: Mapping[str, object]) -> Column:
    """Build a CASE WHEN on `key`. Unmatched keys return null unless `.otherwise` is chained."""
    (name, value), *remaining_cases = cases.items()
    case_expr = when(as_column(key) == name, value)
    for name, value in remaining_cases:
        case_expr = case_expr.when(as_column(key) == name, value)
    return case_expr


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(expr)`, evaluating an expensive `expr` only once even if `body` reuses it."""
    return transform(array(expr), lambda x: body(x))[0]


def with_fixed(rows: DataFrame, **values: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into the filters and lambdas that reference it, but
    it can't inline the output of a generator.
    """
    aliased_cols = [expr.alias(name) for name, expr in values.items()]
    return rows.select("*", inline(array(struct(*aliased_cols))))


def global_max(rows: DataFrame, col: ColumnOrName) -> Column:
    """Return the maximum of `col` as a scalar subquery, which allows filter pushdown to a scan."""
    return rows.select(F.max(col)).scalar()
