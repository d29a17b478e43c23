"""Row numbering that avoids a single-partition sort of the whole dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from aislewatch.functions.columns import ColumnOrName
from aislewatch.primitives.staging import materialize
from aislewatch.primitives.timeline import Timeline


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per key. `order_by` must define a total order.

    Rows are range-partitioned and numbered in parallel. The range boundaries come from a sample,
    so the partitions are materialized to ensure that a retried task sees the same ranges.
    """
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "range_no", spark_partition_id()
    )
    timeline = Timeline(keys, "range_no", ties=order_by, slice_width=1)
    return timeline.running(materialize(ranges), **{name: (F.sum, lit(1))}).drop(
        "range_no"
    )


def top_rows(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top `limit` rows, numbered from 1. Only each partition's top rows are shuffled."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias(name), "*")
