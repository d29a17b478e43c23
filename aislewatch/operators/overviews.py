"""Summary queries over the history tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from aislewatch.channels import DEFAULT_LIMITS
from aislewatch.functions.columns import is_true
from aislewatch.functions.numeric import (
    HOUR_MS,
    finite,
    floor_to,
    epoch_ms_to_timestamp,
    is_finite,
)
from aislewatch.operators.risk import HIGH_RISK_BELOW_S
from aislewatch.primitives.ranking import top_rows
from aislewatch.vocabulary import AlertType, FaultType

LOW_BATTERY_ROWS = 50

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
HLL_LG_CONFIG_K = 14


def telemetry_overview(telemetry: DataFrame) -> DataFrame:
    """Return one row with message and robot counts, mean motor current and the busiest robot."""
    current = finite("motor_current")
    per_robot = telemetry.groupBy("robot_id").agg(
        count("*").alias("n_msgs"),
        F.sum(current).alias("total_current"),
        count(current).alias("n_currents"),
    )
    sort_key = _count_desc_sort_key("n_msgs", "robot_id")
    return per_robot.select(
        coalesce(F.sum("n_msgs"), lit(0)).alias("n_msgs"),
        count("robot_id").alias("n_robots"),
        try_divide(F.sum("total_current"), F.sum("n_currents")).alias("avg_current"),
        min_by("robot_id", sort_key).alias("busiest_robot"),
        min_by("n_msgs", sort_key).alias("busiest_msgs"),
    )


def robot_avg_temp(telemetry: DataFrame) -> DataFrame:
    return telemetry.groupBy("robot_id").agg(
        count("*").alias("n_msgs"), avg(finite("motor_temp")).alias("avg_temp")
    )


def approx_distinct_robots(telemetry: DataFrame) -> DataFrame:
    """Count messages and estimate distinct robots per UTC hour using HyperLogLog.

    The result includes a grand total row with a null `hour_start`.
    """
    # Hash the ids first because the sketch ignores empty strings.
    id_hash = when(col("robot_id").isNotNull(), xxhash64("robot_id"))
    hourly = (
        telemetry.filter(col("ts").isNotNull())
        .groupBy(floor_to("ts", HOUR_MS).alias("hour_ts"))
        .agg(
            count("*").alias("n_msgs"),
            hll_sketch_agg(id_hash, HLL_LG_CONFIG_K).alias("robots"),
        )
    )
    overall = hourly.select(
        lit(None), coalesce(F.sum("n_msgs"), lit(0)), hll_union_agg("robots", True)
    )
    # Hours outside the valid timestamp range count only towards the grand total.
    valid_hours = hourly.filter(epoch_ms_to_timestamp("hour_ts").isNotNull())
    return valid_hours.union(overall).select(
        epoch_ms_to_timestamp("hour_ts").alias("hour_start"),
        "n_msgs",
        hll_sketch_estimate("robots").alias("n_robots"),
    )


def arrival_hour() -> list[Column]:
    """Return `received_day` and `received_hour` in UTC, regardless of the session time zone."""
    epoch_hours = floor(col("received_ts") / HOUR_MS)
    return [
        date_from_unix_date(floor(epoch_hours / 24).cast("int")).alias("received_day"),
        pmod(epoch_hours, lit(24)).cast("int").alias("received_hour"),
    ]


def arrivals_per_hour(telemetry: DataFrame) -> DataFrame:
    """Summarize stored telemetry per arrival hour to help find gaps in the history."""
    return telemetry.groupBy(*arrival_hour()).agg(
        count("*").alias("n_rows"),
        count_distinct("robot_id").alias("n_robots"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def low_battery_latest(
    telemetry: DataFrame, limit: int = LOW_BATTERY_ROWS
) -> DataFrame:
    """Return the latest readings with a battery level below the default limit."""
    is_low = (col("battery_pct") < DEFAULT_LIMITS["battery_pct"]) & is_finite(
        "battery_pct"
    )
    readings = telemetry.filter(is_low).select(
        "msg_id", "robot_id", "battery_pct", "ts"
    )
    return top_rows(readings, "recency", [desc("ts"), desc("msg_id")], limit)


def anomaly_counts_by_type(anomalies: DataFrame) -> DataFrame:
    return anomalies.groupBy("type").agg(
        count("*").alias("n_alerts"),
        count_distinct("robot_id").alias("n_robots"),
        count_if(_has_reason("motor_temp")).alias("n_motor_temp"),
        count_if(_has_reason("motor_current")).alias("n_motor_current"),
    )


def temp_alerts_per_robot(anomalies: DataFrame) -> DataFrame:
    """Rank robots by their number of overheating alerts; ties share a rank."""
    counts = (
        anomalies.filter((col("type") == AlertType.HEALTH) & _has_reason("motor_temp"))
        .groupBy("robot_id")
        .agg(count("*").alias("n_alerts"))
    )
    # The unpartitioned window covers only the distinct counts: at most sqrt(2n) rows for n alerts.
    cumulative_robots = F.sum("count").over(Window.orderBy(desc("n_alerts")))
    ranks = (
        counts.groupBy("n_alerts")
        .count()
        .select("n_alerts", (cumulative_robots - col("count") + 1).alias("alert_rank"))
    )
    return counts.join(ranks, "n_alerts").select("robot_id", "n_alerts", "alert_rank")


def fault_overview(faults: DataFrame) -> DataFrame:
    """Return fault counts and mean planned duration, per fault type and in total.

    The `most_frequent` column flags the most common type.
    """
    metrics = [
        count("*").alias("n_faults"),
        count_distinct("fault_type").alias("n_types"),
        avg(finite("end_time_s") - finite("start_time_s")).alias("avg_duration_s"),
    ]
    per_type = faults.groupBy(lit(False).alias("is_total"), "fault_type").agg(*metrics)
    total = faults.select(lit(True).alias("is_total"), *metrics)
    top_type = per_type.select(
        min_by("fault_type", _count_desc_sort_key("n_faults", "fault_type"))
    )
    return per_type.unionByName(total, allowMissingColumns=True).withColumn(
        "most_frequent", is_true(col("fault_type") == top_type.scalar())
    )


def faults_with_temp(faults: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return the fault count and mean motor temperature of each robot with faults.

    `n_pairs` is the row count of an inner join of the two tables, computed without running it.
    """
    n_pairs = col("n_faults") * coalesce("n_msgs", lit(0))
    return (
        faults.filter(col("robot_id").isNotNull())
        .groupBy("robot_id")
        .agg(count("*").alias("n_faults"))
        .join(robot_avg_temp(telemetry), "robot_id", "left")
        .select("robot_id", "n_faults", n_pairs.alias("n_pairs"), "avg_temp")
    )


def thermal_fault_plateaus(faults: DataFrame) -> DataFrame:
    return faults.filter(col("fault_type") == FaultType.HEAT_RAMP).select(
        "fault_id", "robot_id", "start_time_s", "end_time_s", "params.plateau_temp_c"
    )


def prediction_overview(predictions: DataFrame) -> DataFrame:
    """Summarize stored forecasts per channel, plus a grand total row with a null `channel`."""
    lead_time = finite("lead_time_s")
    urgency = struct(
        lead_time.alias("min_lead_time_s"),
        col("robot_id").alias("urgent_robot"),
        col("channel").alias("urgent_channel"),
    )
    return (
        predictions.withColumn("urgency", when(lead_time.isNotNull(), urgency))
        .rollup("channel")
        .agg(
            count("*").alias("n_predictions"),
            count_distinct("robot_id").alias("n_robots"),
            avg(finite("current_value")).alias("avg_value"),
            count_if(lead_time < HIGH_RISK_BELOW_S).alias("n_urgent"),
            F.min("urgency").alias("most_urgent"),
        )
        .select("*", "most_urgent.*")
        .drop("most_urgent")
    )


def _has_reason(channel: str) -> Column:
    return array_contains("threshold_reasons", channel)


def _count_desc_sort_key(count_col: str, name_col: str) -> Column:
    """Build a sort key for count descending, then name ascending; null if the name is null."""
    return when(col(name_col).isNotNull(), struct(-col(count_col), name_col))
