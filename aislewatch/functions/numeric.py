"""Numeric helpers that handle non-finite sensor readings and out-of-range timestamps."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    timestamp_millis,
    try_subtract,
    when,
)

from aislewatch.functions.columns import ColumnOrName, as_column

# Differences smaller than this are treated as floating-point error.
TOLERANCE = 1e-9

# Approximate maximum epoch time in milliseconds that a Spark timestamp can represent.
MAX_EPOCH_MS = 9_000_000_000_000_000

MAX_LONG = 2**63 - 1
HOUR_MS = 3_600_000

# Leave a day of headroom in the long range, so adding hours to a rounded time can't overflow.
_ROUNDING_LIMIT = MAX_LONG - 24 * HOUR_MS


def is_finite(col: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(col) < math.inf


def finite(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col), as_column(col))


def snap_to_zero(col: ColumnOrName) -> Column:
    return when(F.abs(col) < TOLERANCE, 0.0).otherwise(as_column(col))


def clamp(col: Column, low: float, high: float) -> Column:
    """Clamp the value to [`low`, `high`]. Null becomes `high`."""
    return greatest(lit(low), least(lit(high), col))


def round_half_up(col: Column) -> Column:
    """Round to the nearest integer, with ties rounded toward positive infinity."""
    return floor(col + 0.5)


def floor_to(col: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of `step`, clamping it first to avoid overflow."""
    clamped = clamp(as_column(col), -_ROUNDING_LIMIT, _ROUNDING_LIMIT)
    return when(isnotnull(col), clamped - pmod(clamped, lit(step)))


def ceil_to(col: ColumnOrName, step: int) -> Column:
    """Round an integer up to a multiple of `step`, clamping it first to avoid overflow."""
    clamped = clamp(as_column(col), -_ROUNDING_LIMIT, _ROUNDING_LIMIT)
    return when(isnotnull(col), clamped + pmod(-clamped, lit(step)))


def elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start`, saturating on overflow: clocks send min/max long for missing times."""
    start, end = as_column(start), as_column(end)
    saturated = when(end > start, MAX_LONG).when(end < start, -MAX_LONG)
    return coalesce(try_subtract(end, start), saturated)


def seconds_between(start_ms: ColumnOrName, end_ms: ColumnOrName) -> Column:
    return try_subtract(end_ms, start_ms) / 1000


def epoch_ms_to_timestamp(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp. Out-of-range values return null, not an error."""
    in_range = as_column(epoch_ms).between(-MAX_EPOCH_MS, MAX_EPOCH_MS)
    return timestamp_millis(when(in_range, as_column(epoch_ms)))
