"""Evaluate detector quality and latency against ground truth.

Detectors are scored per unit: one robot in one run. A unit is faulty if any fault was injected into
it, and flagged if the detector fired for it at any time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from aislewatch.functions.columns import is_true
from aislewatch.functions.numeric import seconds_between
from aislewatch.functions.robots import is_real_robot
from aislewatch.operators.ground_truth import with_fault_types
from aislewatch.operators.health import health_alerts, is_unhealthy
from aislewatch.operators.missions import RUN_ROBOT_KEYS, fleet_members
from aislewatch.operators.prealert import detect_prealerts
from aislewatch.primitives.asof import look_ahead
from aislewatch.primitives.staging import as_lookup, materialize
from aislewatch.session import union_all
from aislewatch.vocabulary import AlertType, RunKind

# Maximum accepted delays: from the end of a fault to its alert, and from a pre-alert to dispatch.
ALERT_GRACE_MS = 20_000
DISPATCH_DEADLINE_MS = 20_000

# A run is overloaded if its throughput is below this fraction of its target message rate.
MIN_THROUGHPUT_RATIO = 0.8


def classification_metrics(prediction_col: str) -> list[Column]:
    """Build aggregate expressions that score the boolean `prediction_col` against `has_fault`."""
    predicted = col(prediction_col)
    actual = col("has_fault")
    tp = count_if(predicted & actual)
    fp = count_if(predicted & ~actual)
    fn = count_if(~predicted & actual)
    tn = count_if(~predicted & ~actual)
    return [
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        try_divide(tp, tp + fp).alias("precision"),
        try_divide(tp, tp + fn).alias("recall"),
        when(tp > 0, try_divide(2 * tp, 2 * tp + fp + fn)).alias("f1"),
    ]


def detection_per_robot(
    experiments: DataFrame, anomalies: DataFrame, faults: DataFrame
) -> DataFrame:
    """Return `has_fault`, `detected` and `warned` for each unit in runs with stored alerts."""
    detections = anomalies.groupBy(*RUN_ROBOT_KEYS).agg(
        bool_or(col("type") == AlertType.HEALTH).alias("detected"),
        bool_or(col("type") == AlertType.PREALERT).alias("warned"),
    )
    flags = [is_true(name).alias(name) for name in ("has_fault", "detected", "warned")]
    return (
        fleet_members(
            experiments.join(_distinct_run_ids(anomalies), "run_id", "left_semi")
        )
        .join(_faulty_units(faults), RUN_ROBOT_KEYS, "left")
        .join(detections, RUN_ROBOT_KEYS, "left")
        .select(*RUN_ROBOT_KEYS, *flags)
    )


def detection_scores(
    experiments: DataFrame, anomalies: DataFrame, faults: DataFrame
) -> DataFrame:
    """Compute per-run classification metrics for stored health alerts and pre-alerts."""
    detector_metrics = array(
        struct(
            lit(AlertType.HEALTH).alias("detector"), *classification_metrics("detected")
        ),
        struct(
            lit(AlertType.PREALERT).alias("detector"), *classification_metrics("warned")
        ),
    )
    units = detection_per_robot(experiments, anomalies, faults)
    return (
        units.groupBy("run_id")
        .agg(detector_metrics.alias("both"))
        .select("run_id", inline("both"))
    )


def scores_by_load(
    experiments: DataFrame, anomalies: DataFrame, faults: DataFrame
) -> DataFrame:
    """Compute classification metrics for stored health alerts, pooling load tests by fleet size."""
    load_tests = experiments.filter(col("run_kind") == RunKind.LOAD)
    return (
        detection_per_robot(load_tests, anomalies, faults)
        .join(load_tests.select("run_id", "num_robots"), "run_id")
        .groupBy("num_robots")
        .agg(
            count_distinct("run_id").alias("n_runs"),
            *classification_metrics("detected"),
        )
    )


def replay_detection(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    """Replay `telemetry` through both health detectors and return the flags for each unit.

    `latency_s` is the time from a unit's first fault onset to its first pre-alert at or after it.
    """
    units = (
        telemetry.dropna(subset=RUN_ROBOT_KEYS)
        .groupBy(*RUN_ROBOT_KEYS)
        .agg(is_true(bool_or(is_unhealthy())).alias("detected"))
        .join(_faulty_units(faults), RUN_ROBOT_KEYS, "left")
    )
    latency_s = seconds_between("onset_ts", "ts")
    return (
        units.join(
            detect_prealerts(telemetry).select(*RUN_ROBOT_KEYS, "ts"),
            RUN_ROBOT_KEYS,
            "left",
        )
        .groupBy(*RUN_ROBOT_KEYS, is_true("has_fault").alias("has_fault"), "detected")
        .agg(
            (count("ts") > 0).alias("warned"),
            F.min(when(latency_s >= 0, latency_s)).alias("latency_s"),
        )
    )


def fault_detection_latency(
    telemetry: DataFrame, fault_windows: DataFrame
) -> DataFrame:
    """Run both health detectors and measure each one's time to first alert in every fault window.

    Adds `health_latency_s` and `prealert_latency_s`, null where the detector missed the fault.
    """
    alerts = union_all([health_alerts(telemetry), detect_prealerts(telemetry)])
    is_health = col("type").eqNullSafe(AlertType.HEALTH)
    joined = look_ahead(
        materialize(fault_windows),
        materialize(alerts.select(*RUN_ROBOT_KEYS, "ts", "type")),
        RUN_ROBOT_KEYS,
        probe_time="start_ts",
        fact_time="ts",
        health_ts=(F.min, when(is_health, col("ts"))),
        prealert_ts=(F.min, when(~is_health, col("ts"))),
    )

    def compute_latency(detector: str) -> Column:
        first_alert_ts = col(f"{detector}_ts")
        latency_s = when(
            first_alert_ts <= col("end_ts"), seconds_between("start_ts", first_alert_ts)
        )
        return latency_s.alias(f"{detector}_latency_s")

    return joined.select(
        *fault_windows.columns, compute_latency("health"), compute_latency("prealert")
    )


def forest_vs_thresholds(scored_telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    """Count threshold and isolation forest detections per fault type (null if fault-free)."""
    fault_types = when(col("in_fault"), col("fault_types")).otherwise(array(lit(None)))
    return (
        with_fault_types(scored_telemetry, faults)
        .withColumn("fault_type", explode(fault_types))
        .groupBy("fault_type")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_unhealthy()).alias("n_limit"),
            F.sum("if_anomaly").alias("n_forest"),
            count_if(is_unhealthy(with_model=True)).alias("n_either"),
        )
    )


def onset_alert_latency(faults: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Measure latency from each fault's onset to health alert arrival, in runs with stored alerts."""
    alerted_runs = _distinct_run_ids(anomalies).toDF("alerted_run")
    eligible_faults = (
        faults.dropna(subset=["robot_id", "end_ts"])
        .filter(col("start_ts").isNotNull())
        .select(*RUN_ROBOT_KEYS, "fault_type", "start_ts", "end_ts")
        .distinct()
        .join(alerted_runs, col("run_id").eqNullSafe(col("alerted_run")), "left_semi")
    )
    joined = look_ahead(
        eligible_faults,
        anomalies.filter(col("type") == AlertType.HEALTH),
        RUN_ROBOT_KEYS,
        probe_time="start_ts",
        fact_time="ts",
        arrival=(F.min, struct("received_ts", "msg_id")),
    )
    within_grace_period = col("arrival.received_ts") - ALERT_GRACE_MS <= col("end_ts")
    arrival = when(within_grace_period, col("arrival"))
    return joined.select(
        *eligible_faults.columns,
        arrival.msg_id.alias("alert_msg_id"),
        seconds_between("start_ts", arrival.received_ts).alias("latency_s"),
    )


def dispatch_latency(telemetry: DataFrame, experiments: DataFrame) -> DataFrame:
    """Measure latency from each real robot's pre-alert until its goal is the run's repair node."""
    repair_nodes = experiments.select(
        "run_id", col("repair_node").alias("goal_node")
    ).dropna()
    prealerts = materialize(
        detect_prealerts(telemetry.filter(is_real_robot()))
        .join(repair_nodes, "run_id", "left_semi")
        .select("msg_id", "channel", *RUN_ROBOT_KEYS, "ts")
    )
    # Runs share a small set of repair nodes, so prefiltering drops most messages before any shuffle.
    repair_node_lookup = as_lookup(repair_nodes.select("goal_node").distinct())
    dispatched_telemetry = telemetry.join(
        repair_node_lookup, "goal_node", "left_semi"
    ).join(repair_nodes, ["run_id", "goal_node"], "left_semi")
    joined = look_ahead(
        prealerts,
        dispatched_telemetry,
        RUN_ROBOT_KEYS,
        probe_time="ts",
        fact_time="ts",
        heading_ts=(F.min, "ts"),
    )
    heading_ts = col("heading_ts")
    dispatch_ts = when(heading_ts - col("ts") <= DISPATCH_DEADLINE_MS, heading_ts)
    return joined.select(
        "msg_id",
        "channel",
        *RUN_ROBOT_KEYS,
        dispatch_ts.alias("dispatch_ts"),
        seconds_between("ts", dispatch_ts).alias("latency_s"),
    )


def throughput_by_run(telemetry: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compare each run's achieved message rate with its target rate."""
    zero = lit(0.0)
    target_rate = col("num_robots") * col("hz")
    achieved_rate = coalesce(try_divide("n_msgs", greatest("duration_s", zero)), zero)
    ratio = coalesce(try_divide(achieved_rate, target_rate), zero)
    message_counts = telemetry.groupBy("run_id").agg(count("*").alias("n_msgs"))
    return experiments.join(message_counts, "run_id").select(
        "run_id",
        "run_kind",
        "num_robots",
        "n_msgs",
        target_rate.alias("target_msgs_s"),
        achieved_rate.alias("achieved_msgs_s"),
        ratio.alias("ratio"),
        (ratio < MIN_THROUGHPUT_RATIO).alias("overloaded"),
    )


def _distinct_run_ids(anomalies: DataFrame) -> DataFrame:
    return anomalies.select("run_id").distinct()


def _faulty_units(faults: DataFrame) -> DataFrame:
    return faults.groupBy(*RUN_ROBOT_KEYS).agg(
        lit(True).alias("has_fault"), F.min("start_ts").alias("onset_ts")
    )
