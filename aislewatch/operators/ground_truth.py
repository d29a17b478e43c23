"""Ground-truth labels that distinguish rows recorded during a known fault from nominal rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_distinct, col, size, sort_array

from aislewatch.primitives.intervals import with_covering_intervals


def with_fault_flag(df: DataFrame, faults: DataFrame) -> DataFrame:
    """Add `in_fault`: whether the row's robot had an active fault at `ts`, regardless of run."""
    return _with_active_faults(df, faults).drop("covering")


def with_fault_types(df: DataFrame, faults: DataFrame) -> DataFrame:
    """Add `in_fault` and `fault_types`, the sorted, distinct, non-null types of active faults."""
    fault_types = sort_array(array_distinct(array_compact("covering.fault_type")))
    labelled = _with_active_faults(df, faults, "fault_type")
    return labelled.withColumn("fault_types", fault_types).drop("covering")


def nominal_rows(df: DataFrame, faults: DataFrame) -> DataFrame:
    return with_fault_flag(df, faults).filter(~col("in_fault")).drop("in_fault")


def rows_in_fault_window(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    labelled = with_fault_types(telemetry, faults).filter("in_fault")
    return labelled.select("msg_id", "robot_id", "ts", "fault_types")


def _with_active_faults(
    df: DataFrame, faults: DataFrame, *extra_columns: str
) -> DataFrame:
    fault_intervals = faults.select("robot_id", "start_ts", "end_ts", *extra_columns)
    joined = with_covering_intervals(df, fault_intervals, ["robot_id"], merge=True)
    return joined.withColumn("in_fault", size("covering") > 0)
