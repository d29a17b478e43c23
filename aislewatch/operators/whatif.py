"""What-if faults: inject fault signatures into recorded telemetry to test the detectors."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    when,
)

from aislewatch import schemas
from aislewatch.channels import CHANNEL_NAMES, CHANNELS, Channel
from aislewatch.functions.columns import switch
from aislewatch.functions.draws import DEFAULT_SEED, SeededRandom
from aislewatch.functions.numeric import (
    HOUR_MS,
    MAX_EPOCH_MS,
    clamp,
    finite,
    floor_to,
    is_finite,
    round_half_up,
)
from aislewatch.operators.missions import RUN_ROBOT_KEYS, fleet_members
from aislewatch.primitives.asof import look_ahead, look_back
from aislewatch.primitives.intervals import with_covering_intervals
from aislewatch.primitives.ranking import with_row_number
from aislewatch.primitives.staging import as_lookup, materialize
from aislewatch.vocabulary import FaultType

DEFAULT_DURATION_S = 60.0
DEFAULT_CHANNEL = "motor_current"
ANY_ROBOT = "random"
NOMINAL_DRAIN_PCT_PER_MIN = 0.5

# Salt buckets per hour of affected messages. Caps the number of tasks, and so of files, per hour.
LANES_PER_HOUR = 64

# Default signature parameters for each fault type. A request can override them.
DEFAULT_PARAMS = {
    FaultType.HEAT_RAMP: {
        "ramp_rate_c_per_s": 0.15,
        "plateau_temp_c": 85,
        "ramp_duration_s": 300,
    },
    FaultType.CURRENT_SPIKE: {"peak_a": 4.5, "rise_time_s": 5, "hold_duration_s": 55},
    FaultType.FAST_DRAIN: {"drain_rate_multiplier": 8, "trigger_pct": 60},
    FaultType.FROZEN_SENSOR: {
        "frozen_channel": "min_obstacle_dist",
        "freeze_duration_s": 60,
    },
    FaultType.BURSTS: {
        "channel": DEFAULT_CHANNEL,
        "burst_delta": 0.7,
        "burst_duration_s": 3,
        "burst_interval_s": 15,
    },
    FaultType.SENSOR_NOISE: {"channel": DEFAULT_CHANNEL},
}

# Noise only causes false positives; every other type is a failure that detectors should find.
FAILURE_TYPES = tuple(
    fault_type for fault_type in FaultType if fault_type != FaultType.SENSOR_NOISE
)
SENSORS = (*CHANNEL_NAMES, "min_obstacle_dist")


def resolve_requests(
    requests: DataFrame, experiments: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign fault IDs per run, and a random robot to requests that don't name a fleet member."""
    run_window = Window.partitionBy("run_id")
    members = fleet_members(experiments).select(
        *RUN_ROBOT_KEYS,
        (row_number().over(run_window.orderBy("list_pos")) - 1).alias("slot")
    )
    fleet_sizes = members.groupBy("run_id").agg(count("*").alias("fleet_size"))
    named_members = members.filter(~col("robot_id").isin("", ANY_ROBOT))
    candidates = members.toDF("run_id", "drawn_robot", "drawn_slot")

    status = (
        when(~col("fault_type").isin(*FaultType) | isnull("fault_type"), "unknown_type")
        .when(isnull("fleet_size"), "no_fleet")
        .otherwise("ok")
    )
    needs_robot = (status == "ok") & isnull("slot")
    return (
        with_row_number(
            _with_default_times(requests), "number", ["request_id"], keys=["run_id"]
        )
        .join(fleet_sizes, "run_id", "left")
        .join(named_members, RUN_ROBOT_KEYS, "left")
        .withColumn(
            "drawn_slot", SeededRandom(seed, "request_id").index("robot", "fleet_size")
        )
        .join(candidates, ["run_id", "drawn_slot"], "left")
        .select(
            "request_id",
            "run_id",
            format_string("GEN%d", col("number") - 1).alias("fault_id"),
            status.alias("status"),
            needs_robot.alias("drawn"),
            when(needs_robot, col("drawn_robot"))
            .otherwise(col("robot_id"))
            .alias("robot_id"),
            "start_time_s",
            (col("start_time_s") + col("duration_s")).alias("end_time_s"),
        )
    )


def with_used_params(requests: DataFrame) -> DataFrame:
    """Set `params` to the effective values for each request's fault type; other fields are null.

    Missing values, non-finite values and unknown channel names fall back to their defaults.
    """
    raw_params = col("params") if "params" in requests.columns else lit(None)
    raw_params = raw_params.cast(schemas.FAULT_PARAMS_SCHEMA)
    choices = {"channel": CHANNEL_NAMES, "frozen_channel": SENSORS}

    def resolve_param(name: str) -> Column:
        value = raw_params[name]
        validated = (
            when(value.isin(*choices[name]), value)
            if name in choices
            else finite(value)
        )
        defaults = {
            kind: values[name]
            for kind, values in DEFAULT_PARAMS.items()
            if name in values
        }
        return switch(
            "fault_type",
            {kind: coalesce(validated, lit(defaults[kind])) for kind in defaults},
        )

    params = [
        resolve_param(name).alias(name) for name in schemas.FAULT_PARAMS_SCHEMA.names
    ]
    return requests.withColumn("params", struct(*params))


def apply_faults(
    telemetry: DataFrame, requests: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Replace non-finite readings with null, then apply all faults except noise via `lay_over`."""
    readings = telemetry.withColumns({name: finite(name) for name in SENSORS})
    return lay_over(readings, requests, experiments, FAILURE_TYPES)


def lay_over(
    telemetry: DataFrame,
    requests: DataFrame,
    experiments: DataFrame,
    types: Iterable[FaultType] = FaultType,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all telemetry with the requested failures applied in request order, then the noise.

    `n_applied` counts the requests whose window covers a message. Unaffected messages pass through
    unchanged, without a shuffle. Affected messages are repartitioned to avoid skew, since requests
    may concentrate on a few minutes of one robot's data, which is stored contiguously.
    """
    schedule = _with_frozen_values(
        _build_schedule(requests, experiments, types), telemetry
    )
    fault_cols = (
        "fault_type",
        "sensor",
        "run_start_ts",
        "start_time_s",
        "params",
        "frozen_value",
    )
    windows = _to_intervals(schedule, *fault_cols)
    flagged = _with_is_covered(telemetry, windows)
    partition_keys = floor_to("ts", HOUR_MS), pmod(
        F.hash("msg_id"), lit(LANES_PER_HOUR)
    )
    covered = (
        flagged.filter("is_covered")
        .select(telemetry.columns)
        .repartition(*partition_keys)
    )
    with_faults = (
        with_covering_intervals(covered, windows, RUN_ROBOT_KEYS)
        .withColumns({name: _reading_with_faults(name) for name in SENSORS})
        .withColumns(
            {channel.name: _reading_with_noise(channel, seed) for channel in CHANNELS}
        )
        .select(*telemetry.columns, size("covering").alias("n_applied"))
    )
    return with_faults.union(
        flagged.filter(~col("is_covered")).select(*telemetry.columns, lit(0))
    )


def apply_sensor_noise(
    telemetry: DataFrame,
    requests: DataFrame,
    experiments: DataFrame,
    channel: str = DEFAULT_CHANNEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the channel's readings within noise windows, with `n_requests` and `noisy_value`."""
    schedule = _build_schedule(requests, experiments, [FaultType.SENSOR_NOISE])
    windows = _to_intervals(schedule.filter(col("sensor") == channel))
    readings = telemetry.filter(is_finite(channel)).select(
        "msg_id", *RUN_ROBOT_KEYS, "ts", channel
    )
    with_overlap_count = look_back(
        materialize(_filter_in_windows(readings, windows)),
        _window_boundaries(windows),
        RUN_ROBOT_KEYS,
        probe_time="ts",
        fact_time="edge_ts",
        depth=(F.sum, "step"),
    )
    noise = _gaussian_noise(
        {spec.name: spec for spec in CHANNELS}[channel], col("depth"), seed
    )
    return with_overlap_count.select(
        "msg_id",
        col("depth").cast("int").alias("n_requests"),
        channel,
        (col(channel) + noise).alias("noisy_value"),
    )


def ground_truth_windows(
    telemetry: DataFrame, requests: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Return the time range of the telemetry each failure affected, as ground truth for scoring.

    Row counts come from cumulative sums at the window boundaries, which avoids joining each window
    to all of its rows.
    """
    windows = _to_intervals(
        _build_schedule(requests, experiments, FAILURE_TYPES), "fault_type"
    )
    counts_by_ts = materialize(
        _filter_in_windows(telemetry, windows).groupBy(*RUN_ROBOT_KEYS, "ts").count()
    )
    boundary_totals = look_back(
        _window_boundaries(windows),
        counts_by_ts,
        RUN_ROBOT_KEYS,
        probe_time=col("edge_ts") - 1,
        fact_time="ts",
        n_before=(F.sum, "count"),
        last_ts=(F.max, "ts"),
    )
    with_next_ts = look_ahead(
        windows,
        counts_by_ts,
        RUN_ROBOT_KEYS,
        probe_time="start_ts",
        fact_time="ts",
        next_ts=(F.min, "ts"),
    )
    return (
        boundary_totals.unionByName(with_next_ts, allowMissingColumns=True)
        .groupBy("request_id", *RUN_ROBOT_KEYS, "fault_type")
        .agg(
            F.min("next_ts").alias("start_ts"),
            F.max("last_ts").alias("end_ts"),
            F.sum(-col("step") * col("n_before")).alias("n_rows"),
        )
        .filter(col("n_rows") > 0)
    )


def _with_default_times(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "start_time_s": coalesce("start_time_s", lit(0.0)),
            "duration_s": coalesce("duration_s", lit(DEFAULT_DURATION_S)),
        }
    )


def _build_schedule(
    requests: DataFrame, experiments: DataFrame, types: Iterable[FaultType]
) -> DataFrame:
    """Filter requests to `types` and add `params`, `sensor` and inclusive bounds in epoch ms."""
    start_s = col("start_time_s")
    duration_s = col("duration_s")
    start_ms, end_ms = (
        round_half_up(clamp(seconds * 1000, -MAX_EPOCH_MS, MAX_EPOCH_MS))
        for seconds in (start_s, start_s + duration_s)
    )
    start_ms = when(start_ms / 1000 - start_s >= 0, start_ms).otherwise(start_ms + 1)
    end_ms = when(end_ms / 1000 - start_s <= duration_s, end_ms).otherwise(end_ms - 1)
    run_start = col("run_start_ts")
    return (
        _with_default_times(requests)
        .filter(
            col("fault_type").isin(*types)
            & is_finite(start_s)
            & (duration_s <= math.inf)
        )
        .join(
            experiments.select("run_id", col("start_ts").alias("run_start_ts")),
            "run_id",
        )
        .withColumns({"start_ts": run_start + start_ms, "end_ts": run_start + end_ms})
        .transform(with_used_params)
        .withColumn("sensor", _affected_sensor())
    )


def _to_intervals(schedule: DataFrame, *extra_cols: str) -> DataFrame:
    """Build intervals for `with_covering_intervals`, which sorts by the first field: `request_id`."""
    non_empty = schedule.filter(col("start_ts") <= col("end_ts"))
    columns = [*RUN_ROBOT_KEYS, "request_id", "start_ts", "end_ts", *extra_cols]
    return materialize(non_empty.select(columns))


def _window_boundaries(windows: DataFrame) -> DataFrame:
    """Explode each window into two rows: `step` 1 at its start and -1 just after its end."""
    edge_ts = when(col("step") == 1, col("start_ts")).otherwise(col("end_ts") + 1)
    return windows.withColumn("step", explode(lit([1, -1]))).withColumn(
        "edge_ts", edge_ts
    )


def _with_is_covered(df: DataFrame, windows: DataFrame) -> DataFrame:
    intervals = windows.select(*RUN_ROBOT_KEYS, "start_ts", "end_ts")
    matched = with_covering_intervals(df, intervals, RUN_ROBOT_KEYS, merge=True)
    return matched.select(*df.columns, (size("covering") > 0).alias("is_covered"))


def _filter_in_windows(df: DataFrame, windows: DataFrame) -> DataFrame:
    return _with_is_covered(df, windows).filter("is_covered").drop("is_covered")


def _affected_sensor() -> Column:
    sensors = {
        FaultType.HEAT_RAMP: "motor_temp",
        FaultType.CURRENT_SPIKE: "motor_current",
        FaultType.FAST_DRAIN: "battery_pct",
        FaultType.FROZEN_SENSOR: col("params.frozen_channel"),
    }
    return switch("fault_type", sensors).otherwise(col("params.channel"))


def _with_frozen_values(schedule: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `frozen_value` to frozen-sensor faults, taken from the last message before they start."""
    is_freeze = col("fault_type") == FaultType.FROZEN_SENSOR
    freeze_faults = schedule.filter(is_freeze)
    affected_robots = as_lookup(freeze_faults.select(*RUN_ROBOT_KEYS).distinct())
    with_last_message = look_back(
        freeze_faults,
        readings.join(affected_robots, RUN_ROBOT_KEYS, "left_semi"),
        RUN_ROBOT_KEYS,
        probe_time=col("start_ts") - 1,
        fact_time="ts",
        last=(F.max, struct("ts", "msg_id", *SENSORS)),
    )
    value = switch("sensor", {name: finite(col("last")[name]) for name in SENSORS})
    with_frozen_value = with_last_message.withColumn("frozen_value", value)
    return with_frozen_value.unionByName(
        schedule.filter(~is_freeze), allowMissingColumns=True
    )


def _reading_with_faults(sensor: str) -> Column:
    faults = F.filter("covering", lambda fault: fault.sensor == sensor)
    failures = F.filter(
        faults, lambda fault: fault.fault_type != FaultType.SENSOR_NOISE
    )
    return aggregate(failures, finite(sensor), _apply_fault_signature)


def _reading_with_noise(channel: Channel, seed: int) -> Column:
    def is_noise(fault: Column) -> Column:
        return (fault.fault_type == FaultType.SENSOR_NOISE) & (
            fault.sensor == channel.name
        )

    return col(channel.name) + _gaussian_noise(
        channel, size(F.filter("covering", is_noise)), seed
    )


def _gaussian_noise(channel: Channel, n_requests: Column, seed: int) -> Column:
    """Sample one Gaussian for all overlapping requests; they are independent, so variances add."""
    stddev = channel.noise_deviation * sqrt(n_requests)
    return SeededRandom(seed, "msg_id").normal(channel.name, 0.0, stddev)


def _apply_fault_signature(reading: Column, fault: Column) -> Column:
    """Apply one fault to a reading. A null reading stays null unless the sensor is frozen.

    A spike without a positive rise time peaks immediately. Bursts require a positive interval.
    """
    params = fault.params
    elapsed_s = (col("ts") - fault.run_start_ts) / 1000 - fault.start_time_s
    ramped_temp = reading + params.ramp_rate_c_per_s * elapsed_s
    rise_fraction = when(
        elapsed_s < params.rise_time_s, elapsed_s / params.rise_time_s
    ).otherwise(1.0)
    extra_drain_per_min = NOMINAL_DRAIN_PCT_PER_MIN * (params.drain_rate_multiplier - 1)
    interval_s = when(params.burst_interval_s > 0, params.burst_interval_s)
    in_burst = elapsed_s % interval_s < params.burst_duration_s
    signatures = {
        FaultType.HEAT_RAMP: least(ramped_temp, params.plateau_temp_c),
        FaultType.CURRENT_SPIKE: reading + (params.peak_a - reading) * rise_fraction,
        FaultType.FAST_DRAIN: greatest(
            reading - extra_drain_per_min * elapsed_s / 60, lit(0)
        ),
        FaultType.BURSTS: reading + when(in_burst, params.burst_delta).otherwise(0),
    }
    return when(fault.fault_type == FaultType.FROZEN_SENSOR, fault.frozen_value).when(
        reading.isNotNull(), switch(fault.fault_type, signatures)
    )
