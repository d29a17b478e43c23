"""Apply fault requests to build a what-if history that other jobs can read like a real one."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aislewatch import schemas
from aislewatch.functions.draws import DEFAULT_SEED
from aislewatch.operators import whatif
from aislewatch.primitives.staging import materialize
from aislewatch.session import run_concurrently
from aislewatch.sources.storage import Storage
from aislewatch.sources.tables import read_table, write_table


def inject_faults(
    history_dir: str,
    requests: DataFrame,
    experiments: DataFrame,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a what-if history to the new directory `output_dir` and return the accepted requests.

    Writes `telemetry`, modified where a request applies; `injected_faults`, the ground truth for
    every fault that affected a message; and `refused_requests`, with each rejection status.
    Each accepted request includes its robot (specified or randomly assigned), the `params` used by
    its fault type, and its ground truth `start_ts` and `end_ts`, if any. Noise is never recorded
    as ground truth.
    """
    spark = requests.sparkSession
    if Storage(spark).names_in(output_dir):
        raise FileExistsError(f"{output_dir} already holds tables")
    telemetry = read_table(spark, history_dir, "telemetry")
    details = requests.drop("run_id", "robot_id", "start_time_s")
    resolved = whatif.resolve_requests(requests, experiments, seed).join(
        details, "request_id"
    )
    resolved = materialize(resolved)
    is_ok = col("status") == "ok"
    accepted = whatif.with_used_params(resolved.filter(is_ok))

    def write_output(table_name: str, df: DataFrame) -> None:
        write_table(df, table_name, f"{output_dir}/{table_name}")

    def write_telemetry() -> None:
        modified = whatif.lay_over(telemetry, accepted, experiments, seed=seed)
        write_output("telemetry", modified.select(telemetry.columns))

    def write_ground_truth() -> DataFrame:
        windows = whatif.ground_truth_windows(telemetry, accepted, experiments)
        time_ranges = windows.select("request_id", "start_ts", "end_ts")
        faults = materialize(accepted.join(time_ranges, "request_id", "left"))
        write_output(
            "injected_faults",
            faults.dropna(subset="start_ts").select(schemas.FAULT_SCHEMA.names),
        )
        return faults

    write_rejected = partial(write_output, "refused_requests", resolved.filter(~is_ok))
    return run_concurrently(
        spark, [write_ground_truth, write_telemetry, write_rejected]
    )[0]
