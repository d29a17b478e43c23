"""Event-time lag metrics, showing how much late data the detectors' watermarks would drop."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from aislewatch.functions.numeric import elapsed
from aislewatch.primitives.staging import materialize
from aislewatch.primitives.timeline import Timeline

_ARRIVAL_TIMELINE = Timeline(keys=["robot_id"], time="received_ts", ties=["msg_id"])


def late_message_audit(telemetry: DataFrame) -> DataFrame:
    """Summarize, per robot, how far messages lag behind the maximum `ts` received before them."""
    arrival_order = ["received_ts", "msg_id"]
    sorted_messages = materialize(
        telemetry.filter(col("ts").isNotNull())
        .select("robot_id", "ts", *arrival_order)
        .orderBy(arrival_order)
        .withColumn("part", spark_partition_id())
    )

    def compute_lag(df: DataFrame, output_column: str) -> DataFrame:
        return df.select("robot_id", elapsed("ts", "newest_ts").alias(output_column))

    robot_running_max = _ARRIVAL_TIMELINE.running(
        sorted_messages, newest_ts=(F.max, "ts")
    )
    lag_ms = col("behind_fleet")
    return (
        compute_lag(_with_running_max_ts(sorted_messages), "behind_fleet")
        .unionByName(
            compute_lag(robot_running_max, "behind_itself"), allowMissingColumns=True
        )
        .groupBy("robot_id")
        .agg(
            count(lag_ms).alias("n_rows"),
            count_if(col("behind_itself") > 0).alias("n_out_of_order"),
            count_if(lag_ms > 20_000).alias("n_lag_20s"),
            count_if(lag_ms > 30_000).alias("n_lag_30s"),
            (F.max(lag_ms) / 1000).alias("max_lag_s"),
        )
    )


def _with_running_max_ts(sorted_messages: DataFrame) -> DataFrame:
    """Add `newest_ts`, the running maximum of `ts`, to rows in roughly balanced range partitions.

    Each partition is initialized from the preceding partitions' maxima (one value per partition).
    """
    max_ts_by_partition = dict(
        sorted_messages.groupBy("part").agg(F.max("ts")).collect()
    )

    def add_running_max(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_max = None
        for batch in filter(len, batches):
            ts, partition_id = batch["ts"].to_numpy(), batch["part"][0].as_py()
            if previous_max is None:
                previous_max = max(
                    (
                        max_ts
                        for i, max_ts in max_ts_by_partition.items()
                        if i < partition_id
                    ),
                    default=ts[0],
                )
            running_max = np.maximum(np.maximum.accumulate(ts), previous_max)
            previous_max = running_max[-1]
            yield batch.drop_columns("part").append_column(
                "newest_ts", pa.array(running_max)
            )

    projected = sorted_messages.select("robot_id", "ts", "part")
    return projected.mapInArrow(
        add_running_max, "robot_id string, ts long, newest_ts long"
    )
