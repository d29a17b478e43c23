import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from aislewatch.jobs.calibration import run_calibration, evaluate_thresholds
from aislewatch.operators.overviews import approx_distinct_robots
from aislewatch.plans.calibration import approx_nominal_quantiles, nominal_quantiles
from aislewatch.plans.sql import load_sql
from aislewatch.primitives import quantiles
from tests.builders import at, numbered, reading, read_rows, write_tables
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    get_shuffle_columns,
    run_duckdb_query,
)


@pytest.fixture(scope="module")
def uneven_fleet_dir(tmp_path_factory) -> str:
    """Write a dataset skewed towards one robot, including invalid and duplicate messages."""
    rng = random.Random(3)
    robot_ids = ["busy"] * 3000 + [None, "", *[f"R{i}" for i in range(50)]] * 20
    rows = [
        reading(
            rng.uniform(0, 100),
            robot_id=robot_id,
            motor_temp=round(rng.gauss(35, 0.5), 2),
            motor_current=rng.choice(
                [None, math.nan, math.inf, -0.0, rng.gauss(0, 0.01)]
            ),
            battery_pct=rng.choice([59.9, 60.0, 60.1]),
        )
        for robot_id in robot_ids
    ]
    rows += [
        *rows[::7],
        reading(0, robot_id="timeless", ts=None),
        {"received_ts": at(0)},
    ]
    faults = [
        {"robot_id": robot, "start_ts": at(20), "end_ts": at(40)}
        for robot in ("R1", None)
    ]
    base_dir = tmp_path_factory.mktemp("uneven")
    return write_tables(base_dir, telemetry=numbered(rows), injected_faults=faults * 2)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MAX_BROADCAST_ROWS": 10},
        {"MAX_BROADCAST_ROWS": 1},
        {"MAX_SORTED_VALUES": 100},
    ],
)
def test_quantiles_are_exact_for_any_size_limits(
    spark, uneven_fleet_dir, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(quantiles, name, limit)
    expected = run_duckdb_query(uneven_fleet_dir, load_sql("nominal_quantiles"))
    assert_same_rows(nominal_quantiles(spark, uneven_fleet_dir), expected)


def test_sparse_readings_shuffle_once_with_pruned_columns(
    spark, uneven_fleet_dir, stored_plans
):
    nominal_quantiles(spark, uneven_fleet_dir)
    _histogram, second_pass = [
        plan for plan in stored_plans if "motor_temp:double" in plan
    ]
    reading_cols, rank_cols = get_shuffle_columns(second_pass)
    assert reading_cols == {"robot_id", "channel", "bin", "value"}
    assert "value" not in rank_cols


def test_third_scan_is_filtered_to_robots_with_oversized_bins(
    spark, uneven_fleet_dir, stored_plans, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 100)
    nominal_quantiles(spark, uneven_fleet_dir)
    assert "EqualTo(robot_id,busy)" in stored_plans[-1]


def test_empty_history_returns_no_quantiles(spark, tmp_path):
    assert nominal_quantiles(spark, write_tables(tmp_path)).collect() == []


def test_thresholds_relax_only_on_false_positives_and_never_tighten(spark, tmp_path):
    def make_alerts(channel: str, *seconds: int) -> list[dict]:
        alert = {"type": "salute", "robot_id": "R1", "threshold_reasons": [channel]}
        return [{**alert, "ts": at(second)} for second in seconds]

    nominal_rows = [reading(second, motor_temp=58.125) for second in range(100)]
    faulty_rows = [reading(second, motor_temp=84.0) for second in (200, 250, 300)]
    alerts = make_alerts("motor_temp", 1, 2, 3) + make_alerts("battery_pct", 1, 2, 3)
    history_dir = write_tables(
        tmp_path,
        telemetry=numbered(nominal_rows + faulty_rows),
        anomalies=numbered(alerts + make_alerts("motor_current", 1, 2, 200, 300)),
        injected_faults=[{"robot_id": "R1", "start_ts": at(200), "end_ts": at(300)}]
        * 2,
    )
    thresholds_path = tmp_path / "thresholds.json"
    thresholds_path.write_text("an earlier document")

    decisions_df = run_calibration(spark, history_dir, str(thresholds_path))
    assert decisions_df.select("channel", "false_positives", "decision").collect() == [
        ("motor_temp", 3, "relaxed"),
        ("motor_current", 2, "too_few"),
        ("battery_pct", 3, "not_looser"),
    ]
    config = json.loads(thresholds_path.read_text())
    assert list(config.values())[:3] == [58.13, 2.5, 20.0]
    assert (
        config["report"]["motor_temp"]["candidate"] == 58.125 and config["computed_at"]
    )
    evaluation = evaluate_thresholds(spark, history_dir, str(thresholds_path)).first()
    assert evaluation == ("motor_temp", 55.0, 58.13, 100, 0, 3, 3)


def test_missing_history_keeps_default_thresholds(spark, tmp_path):
    output_path = str(tmp_path / "out/limits.json")
    decisions = run_calibration(
        spark, str(tmp_path), output_path, min_false_positives=0
    ).collect()
    assert {row.decision for row in decisions} == {"no_data"}
    assert [row.new_threshold for row in decisions] == [55.0, 2.5, 20.0]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_channel = defaultdict(list)
    for row in run_duckdb_query(data_dir, load_sql("nominal_readings")):
        values_by_channel[row["channel"]].append(row["value"])
    for estimate in approx_nominal_quantiles(spark, data_dir).collect():
        values = np.array(values_by_channel.pop(estimate.channel))
        assert estimate.n_values == len(values)
        for p, quantile in ((0.005, estimate.q_low), (0.995, estimate.q_high)):
            assert (values < quantile).mean() <= p + 0.0005
            assert (values <= quantile).mean() >= p - 0.0005
    assert not values_by_channel


def test_approx_distinct_robot_counts_are_within_five_percent(table, data_dir):
    synthetic_rows = [reading(0, robot_id=f"S{i}") for i in range(60_000)]
    rows = [
        *read_rows(data_dir, "telemetry"),
        *synthetic_rows,
        reading(7200, robot_id=None),
    ]
    ids_by_hour = defaultdict(list)
    for row in rows:
        for hour in () if row["ts"] is None else (row["ts"] // 3_600_000 * 3600, None):
            ids_by_hour[hour].append(row["robot_id"])
    for estimate in collect_rows(approx_distinct_robots(table("telemetry", rows))):
        robot_ids = ids_by_hour.pop(
            estimate["hour_start"] and estimate["hour_start"].timestamp()
        )
        distinct_count = len(set(robot_ids) - {None})
        assert estimate["n_msgs"] == len(robot_ids)
        assert abs(estimate["n_robots"] - distinct_count) <= 0.05 * distinct_count
    assert not ids_by_hour
