"""What-if queries that inject requested faults into the recorded telemetry."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.channels import CHANNEL_NAMES
from aislewatch.jobs.fault_injection import inject_faults
from aislewatch.operators import evaluation, whatif
from aislewatch.operators.missions import RUN_ROBOT_KEYS
from aislewatch.primitives.staging import as_lookup, materialize, scratch_folder
from aislewatch.sources.tables import read_tables


def resolve_fault_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve partially specified fault requests to concrete robots and time windows."""
    return whatif.resolve_requests(
        *read_tables(spark, data_dir, "fault_requests", "experiments")
    )


def apply_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message's readings with the requested failures applied."""
    with_faults = whatif.apply_faults(*_read_inputs(spark, data_dir))
    return with_faults.select("msg_id", *whatif.SENSORS, "n_applied")


def apply_sensor_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the requested sensor noise to the motor current, seeded for reproducibility."""
    noisy = whatif.apply_sensor_noise(
        *_read_inputs(spark, data_dir), channel="motor_current"
    )
    return noisy.withColumnRenamed("noisy_value", "noisy_current")


def fault_truth_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of the telemetry that each requested failure actually affected."""
    return whatif.ground_truth_windows(*_read_inputs(spark, data_dir))


def whatif_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether and how soon hard thresholds and pre-alerts detect each requested failure."""
    telemetry, requests, experiments = _read_inputs(spark, data_dir)
    affected_robots = as_lookup(requests.select("robot_id").distinct())
    inputs = (
        telemetry.join(affected_robots, "robot_id", "left_semi"),
        requests,
        experiments,
    )
    with_faults = whatif.apply_faults(*inputs).select(
        "msg_id", "ts", *RUN_ROBOT_KEYS, *CHANNEL_NAMES
    )
    return evaluation.fault_detection_latency(
        materialize(with_faults), whatif.ground_truth_windows(*inputs)
    )


def fault_injection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject custom faults into a what-if history and return the accepted requests and parameters."""
    inputs = read_tables(spark, data_dir, "custom_fault_requests", "experiments")
    accepted = inject_faults(data_dir, *inputs, scratch_folder(spark, "whatif"))
    time_cols = ["start_time_s", "end_time_s", "start_ts", "end_ts"]
    request_cols = ["request_id", "fault_id", *RUN_ROBOT_KEYS, "drawn", "fault_type"]
    return accepted.select(*request_cols, *time_cols, "params.*")


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "telemetry", "fault_requests", "experiments")
