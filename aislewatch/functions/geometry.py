"""2D geometry on line segments, stored as structs with a start `x`, `y` and offset `dx`, `dy`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    cos,
    greatest,
    hypot,
    lit,
    sin,
    try_divide,
)

from aislewatch.functions.numeric import clamp


def projection_fraction(segment: Column, x: Column, y: Column) -> Column:
    """Project (x, y) onto the segment and return its position, clamped to 0 (start) to 1 (end)."""
    dot_product = (x - segment.x) * segment.dx + (y - segment.y) * segment.dy
    squared_length = segment.dx * segment.dx + segment.dy * segment.dy
    return clamp(coalesce(try_divide(dot_product, squared_length), lit(0.0)), 0.0, 1.0)


def with_bearing(segment: Column) -> Column:
    """Precompute the fields `distance_to_segment` needs, to avoid recomputing them per point."""
    angle = atan2(segment.dy, segment.dx)
    return (
        segment.withField("cos", cos(angle))
        .withField("sin", sin(angle))
        .withField("half_length", hypot(segment.dx, segment.dy) / 2)
    )


def distance_to_point(point: Column, x: Column, y: Column) -> Column:
    return hypot(x - point.x, y - point.y)


def distance_to_segment(segment: Column, x: Column, y: Column) -> Column:
    """Return the distance from (x, y) to a segment from `with_bearing`, including its endpoints."""
    parallel_offset = (x - segment.x) * segment.cos + (y - segment.y) * segment.sin
    perpendicular_offset = (x - segment.x) * segment.sin - (y - segment.y) * segment.cos
    overshoot = F.abs(parallel_offset - segment.half_length) - segment.half_length
    return hypot(perpendicular_offset, greatest(overshoot, lit(0.0)))
