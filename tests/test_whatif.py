import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from aislewatch import schemas
from aislewatch.jobs.fault_injection import inject_faults
from aislewatch.operators import whatif
from aislewatch.plans import whatif as queries
from aislewatch.plans.sql import load_sql
from aislewatch.session import create_local_df
from aislewatch.sources.tables import read_table
from aislewatch.vocabulary import FaultType
from tests import brute_force
from tests.builders import (
    T0,
    at,
    numbered,
    reading,
    read_rows,
    generate_edge_case_telemetry,
    write_tables,
)
from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    run_duckdb_query,
)

TABLES = ("telemetry", "fault_requests", "experiments")
RUN = {"run_id": "run", "start_ts": T0}


def read_inputs(data_dir: str) -> list[list[dict]]:
    return [read_rows(data_dir, name) for name in TABLES]


def count_noise_requests_per_row(*inputs: list[dict]) -> Counter:
    return Counter(
        row["msg_id"]
        for request, _, matches in brute_force.match_rows_to_requests(*inputs)
        for row, _ in matches
        if request["fault_type"] == "rumore_sensore"
        and brute_force.is_finite(row["motor_current"])
    )


def test_applying_stored_requests_matches_brute_force(spark, data_dir):
    expected = brute_force.apply_faults(*read_inputs(data_dir))
    assert_same_rows(queries.apply_faults(spark, data_dir), expected)


@pytest.fixture(scope="module")
def pile_up() -> list[list[dict]]:
    """Return telemetry, heavily overlapping fault requests and the run record for two robots."""
    rng = random.Random(1)
    requests = [
        {
            "request_id": request_id,
            "run_id": rng.choice(["run", "run", "run", "unknown", None]),
            "robot_id": rng.choice(["R0", "R1", "random", None]),
            "fault_type": rng.choice([*FaultType, "unknown", None]),
            "start_time_s": rng.choice([None, 0.0005, rng.randrange(8_000) / 4]),
            "duration_s": rng.choice([None, 0.0, -5.0, 300.0, 9e4, math.inf, math.nan]),
        }
        for request_id in rng.sample(range(1_000), 700)
    ]
    return [generate_edge_case_telemetry(seed=6, n_robots=2), requests, [RUN]]


def test_overlapping_requests_are_applied_in_order(table, pile_up):
    expected = brute_force.apply_faults(*pile_up)
    assert max(row["n_applied"] for row in expected) > 16
    altered_df = whatif.apply_faults(*map(table, TABLES, pile_up))
    assert_same_rows(altered_df.select(list(expected[0])), expected)


def test_overlapping_requests_have_separate_ground_truth_windows(table, pile_up):
    expected = []
    for request, _, matches in brute_force.match_rows_to_requests(*pile_up):
        times = [row["ts"] for row, _ in matches]
        if times and request["fault_type"] in whatif.FAILURE_TYPES:
            columns = ("request_id", "run_id", "robot_id", "fault_type")
            window = {
                "start_ts": min(times),
                "end_ts": max(times),
                "n_rows": len(times),
            }
            expected.append({name: request[name] for name in columns} | window)
    assert_same_rows(
        whatif.ground_truth_windows(*map(table, TABLES, pile_up)), expected
    )


def test_overlapping_noise_requests_are_all_counted(table, pile_up):
    noisy = whatif.apply_sensor_noise(*map(table, TABLES, pile_up)).collect()
    assert {
        row.msg_id: row.n_requests for row in noisy
    } == count_noise_requests_per_row(*pile_up)


def test_request_params_override_defaults(spark, table):
    request = {"run_id": "run", "robot_id": "R1", "start_time_s": 5.0}
    overrides = {
        FaultType.HEAT_RAMP: {"ramp_rate_c_per_s": 2.0},
        FaultType.FROZEN_SENSOR: {"frozen_channel": "battery_pct"},
        FaultType.BURSTS: {"channel": "motor_temp", "burst_delta": 9.0},
    }
    requests = [
        {**request, "fault_type": kind, "params": params}
        for kind, params in overrides.items()
    ]
    schema = schemas.record(
        schemas.TABLE_SCHEMAS["fault_requests"], params=schemas.FAULT_PARAMS_SCHEMA
    )
    altered_df = whatif.apply_faults(
        table("telemetry", numbered([reading(0, battery_pct=77.0), reading(7)])),
        create_local_df(spark, numbered(requests, "request_id"), schema),
        table("experiments", [RUN]),
    )
    assert altered_df.filter("msg_id = 1").select(*whatif.SENSORS).first() == (
        48.0,
        1.5,
        77.0,
        3.4,
    )


def test_noise_is_gaussian_and_applied_only_to_matched_rows(spark, data_dir):
    expected_counts = count_noise_requests_per_row(*read_inputs(data_dir))
    noisy = queries.apply_sensor_noise(spark, data_dir).collect()
    assert {row.msg_id: row.n_requests for row in noisy} == expected_counts
    z_scores = [
        (r.noisy_current - r.motor_current) / (0.35 * r.n_requests**0.5) for r in noisy
    ]
    tolerance = 4 / math.sqrt(len(z_scores))
    assert abs(np.mean(z_scores)) < tolerance and abs(np.std(z_scores) - 1) < tolerance


def test_overlapping_noise_is_additive_and_deterministic(table):
    request = {"run_id": "run", "robot_id": "R1", "fault_type": FaultType.SENSOR_NOISE}
    telemetry_df = table("telemetry", numbered([reading(1)] * 5_000))
    requests_df = table("fault_requests", numbered([request] * 4, "request_id"))
    fault_inputs = requests_df, table("experiments", [RUN])
    noisy = collect_rows(whatif.apply_sensor_noise(telemetry_df, *fault_inputs))
    assert 0.67 < np.std([row["noisy_value"] for row in noisy]) < 0.73
    assert_same_rows(
        whatif.apply_sensor_noise(telemetry_df.orderBy(desc("msg_id")), *fault_inputs),
        noisy,
    )


def test_resolve_requests_assigns_fault_ids_and_robots(table):
    fleet = [{"robot_id": robot_id} for robot_id in ("R1", "R2", "R2", None, "R3")]
    runs = [
        {**RUN, "fleet": fleet},
        {"run_id": "deserted", "fleet": [{"robot_id": None}]},
    ]
    request = {"run_id": "run", "fault_type": FaultType.HEAT_RAMP, "robot_id": "random"}
    requests = [
        {**request, "robot_id": "R2", "start_time_s": 5.0, "duration_s": 1.5},
        {**request, "fault_type": None},
        {**request, "run_id": "deserted"},
        {**request, "run_id": None},
        *[
            {**request, "robot_id": robot_id}
            for robot_id in ["random", None, "", "R9"] * 750
        ],
    ]
    resolved_df = whatif.resolve_requests(
        table("fault_requests", numbered(requests, "request_id")),
        table("experiments", runs),
    )
    rows = sorted(resolved_df.collect())
    assert [row[2:] for row in rows[:4]] == [
        ("GEN0", "ok", False, "R2", 5.0, 6.5),
        ("GEN1", "unknown_type", False, "random", 0.0, 60.0),
        ("GEN0", "no_fleet", False, "random", 0.0, 60.0),
        ("GEN0", "no_fleet", False, "random", 0.0, 60.0),
    ]
    assert [row.fault_id for row in rows[4:]] == [
        f"GEN{number}" for number in range(2, 3_002)
    ]
    sample_counts = Counter(row.robot_id for row in rows if row.drawn)
    assert sample_counts.keys() == {"R1", "R2", "R3"} and sample_counts.total() == 3_000
    assert all(900 < count < 1_100 for count in sample_counts.values())


def test_whatif_detection_matches_brute_force(spark, data_dir):
    rows, requests, runs = read_inputs(data_dir)
    altered = [
        row | new
        for row, new in zip(rows, brute_force.apply_faults(rows, requests, runs))
    ]
    health_alerts = [
        row
        for row in altered
        if (row["motor_temp"] or 0) > 55
        or (row["motor_current"] or 0) > 2.5
        or (row["battery_pct"] is not None and row["battery_pct"] < 20)
    ]
    expected = run_duckdb_query(data_dir, load_sql("fault_truth_windows"))
    alerts_by_type = {
        "health": health_alerts,
        "prealert": list(brute_force.prealerts(altered)),
    }
    for alert_type, alerts in alerts_by_type.items():
        for fault in expected:
            latencies = [
                (alert["ts"] - fault["start_ts"]) / 1000
                for alert in alerts
                if (alert["run_id"], alert["robot_id"])
                == (fault["run_id"], fault["robot_id"])
                and fault["start_ts"] <= (alert["ts"] or 0) <= fault["end_ts"]
            ]
            fault[f"{alert_type}_latency_s"] = min(latencies, default=None)
    assert_same_rows(queries.whatif_detection(spark, data_dir), expected)


def test_only_matched_rows_are_shuffled(table):
    request = {
        "request_id": 1,
        "run_id": "run",
        "robot_id": "R1",
        "fault_type": "deriva_termica",
    }
    inputs = (
        numbered([reading(1), reading(1, robot_id="R2"), reading(99)]),
        [request],
        [RUN],
    )
    altered_df = whatif.apply_faults(*map(table, TABLES, inputs))
    assert sorted(altered_df.select("msg_id", "n_applied").collect()) == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]
    plan_tree = get_query_plan(altered_df).partition("\n\n")[0]
    matched_plan, unmatched_plan = plan_tree.partition("Union")[2].split("\n   +- ")
    assert (matched_plan.count("- Exchange"), unmatched_plan.count("- Exchange")) == (
        1,
        0,
    )


def test_random_robot_request_produces_altered_telemetry_and_ground_truth(
    spark, table, tmp_path
):
    rows = [
        reading(second, robot_id=robot)
        for second in (0, 6, 9, 99)
        for robot in ("R1", "R2")
    ]
    rows[-1]["motor_temp"] = math.nan
    history_dir = write_tables(tmp_path / "history", telemetry=numbered(rows))
    request = {"run_id": "run", "robot_id": "R1", "start_time_s": 5.0}
    ramp_params = {"ramp_rate_c_per_s": 2.0, "plateau_temp_c": math.inf, "peak_a": 9.0}
    requests = [
        {
            **request,
            "fault_type": FaultType.HEAT_RAMP,
            "robot_id": "random",
            "params": ramp_params,
        },
        {
            **request,
            "fault_type": FaultType.SENSOR_NOISE,
            "params": {"channel": "wheel_rpm"},
        },
        {**request, "fault_type": FaultType.FAST_DRAIN, "start_time_s": 500.0},
        {**request, "fault_type": "wheel_slip"},
    ]
    runs_df = table(
        "experiments", [{**RUN, "fleet": [{"robot_id": "R1"}, {"robot_id": "R2"}]}]
    )
    output_dir = str(tmp_path / "whatif")
    inputs = (
        history_dir,
        table("custom_fault_requests", numbered(requests, "request_id")),
        runs_df,
        output_dir,
    )
    heat, noise, drain = sorted(inject_faults(*inputs).collect())

    assert (heat.drawn, heat.start_ts, heat.end_ts) == (True, at(6), at(9))
    assert heat.params[:4] == (2.0, 85.0, 300.0, None)
    assert (noise.params.channel, noise.start_ts, drain.start_ts) == (
        "motor_current",
        None,
        None,
    )
    (ground_truth,) = read_table(spark, output_dir, "injected_faults").collect()
    assert ground_truth == tuple(heat[name] for name in schemas.FAULT_SCHEMA.names)
    assert (
        spark.read.parquet(f"{output_dir}/refused_requests").first().status
        == "unknown_type"
    )

    altered = sorted(read_table(spark, output_dir, "telemetry").collect())
    assert len(altered) == len(rows) and math.isnan(altered.pop().motor_temp)
    changed_temps = [
        (row.robot_id, row.motor_temp) for row in altered if row.motor_temp != 35
    ]
    assert changed_temps == [(heat.robot_id, 37), (heat.robot_id, 43)]
    assert [row.msg_id for row in altered if row.motor_current != 1.5] == [2, 4]
    with pytest.raises(FileExistsError):
        inject_faults(*inputs)


def test_stored_custom_request_windows_use_resolved_robots(spark, data_dir):
    result_df = queries.fault_injection_job(spark, data_dir)
    accepted_by_id = {row.request_id: row for row in result_df.collect()}
    requests = [
        request | {"robot_id": accepted_by_id[request["request_id"]].robot_id}
        for request in read_rows(data_dir, "custom_fault_requests")
        if request["request_id"] in accepted_by_id
    ]
    rows, _, runs = read_inputs(data_dir)
    for request, _, matches in brute_force.match_rows_to_requests(rows, requests, runs):
        times = [
            row["ts"] for row, _ in matches if request["fault_type"] != "rumore_sensore"
        ]
        row = accepted_by_id[request["request_id"]]
        assert (row.start_ts, row.end_ts) == (
            min(times, default=None),
            max(times, default=None),
        )
    assert any(row.drawn and row.start_ts for row in accepted_by_id.values())
