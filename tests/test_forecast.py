import math
import re

import pytest
from pyspark.sql.functions import lit

from aislewatch.jobs.forecasting import run_failure_forecast
from aislewatch.operators.forecast import backtest_forecasts
from aislewatch.operators.risk import format_lead_time, risk_board
from aislewatch.plans.evaluation import effectiveness_report
from aislewatch.plans.forecasting import forecast_loop, lead_time_error
from aislewatch.plans.sql import load_sql
from aislewatch.sources.tables import read_table
from tests.builders import (
    at,
    numbered,
    reading,
    generate_edge_case_telemetry,
    write_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, run_duckdb_query


def make_ramp_readings(
    channel: str, start: float, rate_per_s: float, duration_s: int, **fields
) -> list[dict]:
    values = {
        second: start + rate_per_s * second for second in range(0, duration_s + 1, 2)
    }
    return [
        reading(second, **{channel: value}, **fields)
        for second, value in values.items()
    ]


def get_min_fit_parallelism(plans: list[str]) -> int:
    """Return the minimum task count for the linear fits. If unspecified, Spark may use one task."""
    partition_counts = re.findall(
        r"slice_start#\d+L, (\d+)\), REPARTITION_BY_NUM", "".join(plans)
    )
    return min(map(int, partition_counts), default=1)


@pytest.fixture(scope="module")
def sparse_fleet_dir(tmp_path_factory) -> str:
    """Write a small dataset that resamples to many points.

    300 robots report every four minutes, and one additional robot overheats.
    """
    nulls = {"motor_current": None, "battery_pct": None}
    seconds = range(0, 3600, 240)
    rows = [
        reading(second, robot_id=f"R{n}", **nulls)
        for n in range(300)
        for second in seconds
    ]
    rows += make_ramp_readings(
        "motor_temp", 60.0, 0.0517, 600, robot_id="overheating", **nulls
    )
    rows.sort(key=lambda row: row["received_ts"])
    return write_tables(tmp_path_factory.mktemp("sparse"), telemetry=numbered(rows))


@pytest.fixture
def forecast(spark, tmp_path):
    def run_forecast(rows: list[dict], without=(), **options) -> list:
        write_rows(
            tmp_path / "telemetry/part.parquet", "telemetry", numbered(rows), without
        )
        (tmp_path / "telemetry/interrupted.parquet").touch()
        output_path = str(tmp_path / "predictions")
        return run_failure_forecast(
            spark, str(tmp_path), output_path, **options
        ).collect()

    return run_forecast


@pytest.mark.parametrize(
    "channel, start, rate, observed_s, lead_s",
    [
        ("motor_temp", 60.0, 0.05, 400, 100),
        ("motor_current", 3.0, 0.01, 100, 50),
        ("battery_pct", 50.0, -0.05, 300, 500),
    ],
)
def test_linear_ramp_lead_time_is_accurate_to_one_bucket(
    forecast, channel, start, rate, observed_s, lead_s
):
    (prediction,) = forecast(
        make_ramp_readings(channel, start, rate, observed_s), without=("run_id",)
    )
    assert (prediction.channel, prediction.run_id) == (channel, None)
    assert prediction.lead_time_s == pytest.approx(lead_s, abs=5)


def test_skips_write_when_there_are_no_predictions(spark, forecast, tmp_path):
    assert run_failure_forecast(
        spark, str(tmp_path), str(tmp_path / "predictions")
    ).isEmpty()
    non_triggering_rows = [
        *[reading(second, motor_temp=35 + second % 4 / 4) for second in range(300)],
        *make_ramp_readings("motor_temp", 70.0, -0.05, 300, robot_id="cooling"),
        *make_ramp_readings(
            "motor_temp", 35.0, 0.02, 300, robot_id="beyond the horizon"
        ),
        *make_ramp_readings("motor_temp", 60.0, 0.2, 50, robot_id="too brief"),
    ]
    assert forecast(non_triggering_rows) == []
    assert not (tmp_path / "predictions").exists()


def test_forecast_filters_by_time_and_run_and_appends_predictions(
    spark, forecast, tmp_path
):
    rows = make_ramp_readings("motor_temp", 60.0, 0.05, 400) + make_ramp_readings(
        "motor_temp", 70.0, 0.05, 200, run_id="past"
    )
    (latest,) = forecast(rows)
    (filtered,) = forecast(rows, now_ts=at(200), run_id="past", lookback_s=100)
    assert (latest.run_id, latest.predicted_at_ts, latest.n_points) == (
        "run",
        at(400),
        61,
    )
    assert (filtered.run_id, filtered.predicted_at_ts, filtered.n_points) == (
        "past",
        at(200),
        21,
    )
    assert read_table(spark, str(tmp_path), "predictions").count() == 2


def test_backtest_matches_full_recompute_at_each_tick(table, tmp_path):
    # Exclude constant channels: their exact ties would expose rounding differences between fits.
    nominal_values = {"motor_current": 1.5, "battery_pct": 60.0}
    rows = [{**row, **nominal_values} for row in generate_edge_case_telemetry(seed=5)]
    expected = run_duckdb_query(
        write_tables(tmp_path, telemetry=rows), load_sql("lead_time_error")
    )
    assert sum(row["error_s"] is not None for row in expected) > 100
    assert_same_rows(backtest_forecasts(table("telemetry", rows)), expected)


def test_report_parallelizes_fits_for_sparse_fleet(
    spark, sparse_fleet_dir, stored_plans
):
    expected = run_duckdb_query(sparse_fleet_dir, load_sql("effectiveness_report"))
    assert any(row["metric"] == "scenarios" and row["value"] > 20 for row in expected)
    assert_same_rows(effectiveness_report(spark, sparse_fleet_dir), expected)
    assert get_min_fit_parallelism(stored_plans) >= 2


def test_forecast_loop_parallelizes_fits_for_sparse_backlog(
    spark, sparse_fleet_dir, stored_plans
):
    expected = run_duckdb_query(sparse_fleet_dir, load_sql("forecast_loop"))
    assert len(expected) > 20
    assert_same_rows(forecast_loop(spark, sparse_fleet_dir), expected)
    assert get_min_fit_parallelism(stored_plans) >= 2


def test_backtest_parallelism_scales_with_point_count_beyond_shuffle_partitions(
    spark, sparse_fleet_dir, stored_plans, monkeypatch
):
    monkeypatch.setattr("aislewatch.operators.forecast.MAX_POINTS_PER_TASK", 10_000)
    expected = run_duckdb_query(sparse_fleet_dir, load_sql("lead_time_error"))
    assert sum(row["error_s"] is not None for row in expected) > 20
    assert_same_rows(lead_time_error(spark, sparse_fleet_dir), expected)
    assert get_min_fit_parallelism(stored_plans) >= 300 * 720 / 10_000


def test_format_lead_time_rounds_half_up(spark):
    labels = {
        -4.5: "-4s",
        -0.2: "0s",
        59.5: "60s",
        90.0: "2min",
        3599.0: "60min",
        5220.0: "1.5h",
    }
    row = (
        spark.range(1)
        .select([format_lead_time(lit(seconds)) for seconds in labels])
        .first()
    )
    assert list(row) == list(labels.values())


def test_active_prealert_overrides_all_stored_forecast_fields(table):
    stored = {"channel": "motor_temp", "predicted_at_ts": 1, "current_value": 70.0}
    predictions = [
        {**stored, "robot_id": f"R{n}", "lead_time_s": 300.0 * n} for n in (1, 2, 3)
    ]
    prealert = {"type": "previsione", "channel": "motor_temp"}
    anomalies = [
        {**prealert, "robot_id": "R2", "received_ts": at(-0.001), "lead_time_s": 60.0},
        {**prealert, "robot_id": "R1", "received_ts": at(0), "lead_time_s": math.nan},
        {"type": "salute", "received_ts": at(120)},
    ]
    risk_df = risk_board(
        table("predictions", predictions), table("anomalies", numbered(anomalies))
    )
    assert sorted(
        risk_df.select("board_rank", "robot_id", "current_value", "risk").collect()
    ) == [
        (1, "R2", 70.0, "mid"),
        (2, "R3", 70.0, "low"),
        (3, "R1", None, None),
    ]
