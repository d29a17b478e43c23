"""Tests that streaming matches batch results across micro-batch splits, restarts and retries."""

import math
import random
import time
from dataclasses import replace

import pytest

from aislewatch import schemas
from aislewatch.jobs.forecasting import run_failure_forecast, start_forecast_loop
from aislewatch.operators.congestion import detect_deadlocks
from aislewatch.plans.fleet import fleet_snapshot
from aislewatch.sources.storage import Storage
from aislewatch.sources.tables import history_appender, read_parquet
from aislewatch.streaming.journal import Journal
from tests.builders import (
    at,
    numbered,
    raw,
    reading,
    generate_edge_case_telemetry,
    write_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, get_query_plan, collect_rows

ROWS = generate_edge_case_telemetry(seed=4, n_rows=600)
TELEMETRY = schemas.TABLE_SCHEMAS["telemetry"]


def make_spike_readings(*seconds: float, **fields) -> list[dict]:
    return [reading(second, motor_current=2.2, **fields) for second in seconds]


@pytest.mark.parametrize(
    ("failing_step", "survivor"), [("write_text", "old"), ("remove", "new")]
)
def test_journal_recovers_from_interrupted_write(
    spark, tmp_path, monkeypatch, failing_step, survivor
):
    journal = Journal(spark, str(tmp_path))
    journal.write("old")
    monkeypatch.setattr(Storage, failing_step, None)
    with pytest.raises(TypeError):
        journal.write("new")
    assert Journal(spark, str(tmp_path)).read(default=None) == survivor


def test_history_append_is_idempotent_after_partial_failure(
    spark, table, tmp_path, monkeypatch
):
    df = table("telemetry", numbered([reading(0), reading(4000), reading(1, ts=None)]))
    original_move = Storage.move
    allowed_moves = iter(range(2))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Storage, "move", lambda *args: (next(allowed_moves), original_move(*args))
        )
        history_appender(str(tmp_path), "telemetry")(df, "first")
    for _ in range(2):
        history_appender(str(tmp_path), "telemetry")(df, "first")
    assert_same_rows(
        read_parquet(spark, f"{tmp_path}/telemetry", TELEMETRY), collect_rows(df)
    )


def test_snapshot_and_forecast_prune_old_partitions(
    spark, table, tmp_path, stored_plans
):
    old = [reading(hour * 3600, robot_id="R2") for hour in range(5)]
    ramp = [
        reading(35_800 + step, motor_temp=60 + step / 20) for step in range(0, 210, 2)
    ]
    rows = numbered([*old, *ramp, reading(35_999, robot_id="R3"), reading(0, ts=None)])
    history_appender(str(tmp_path), "telemetry")(table("telemetry", rows), "all")
    write_rows(tmp_path / "operator_actions.parquet", "operator_actions", [])

    snapshot_df = fleet_snapshot(spark, str(tmp_path))
    assert {row.robot_id for row in snapshot_df.collect()} == {"R1", "R3"}
    assert f"ts_hour={at(0)}" not in str(snapshot_df.inputFiles())
    assert (
        run_failure_forecast(spark, str(tmp_path), f"{tmp_path}/out").first().n_points
        == 42
    )
    for plan in (get_query_plan(snapshot_df), "".join(stored_plans)):
        assert "PartitionFilters: [isnotnull(ts_hour" in plan
