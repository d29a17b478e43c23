import math

import pytest

from aislewatch.channels import CHANNEL_NAMES
from aislewatch.operators.trends import channel_trends, resample
from aislewatch.primitives.timeline import SLICE_COLUMN
from tests.builders import T0, reading
from tests.comparison import get_query_plan, get_shuffle_columns


def test_channel_means_are_shuffled_in_wide_format(table):
    trends_df = channel_trends(
        table("telemetry", [reading(second) for second in range(60)])
    )
    _total_columns, mean_columns, _sum_columns = get_shuffle_columns(
        get_query_plan(trends_df)
    )
    value_columns = [f"{name}_value" for name in CHANNEL_NAMES]
    assert mean_columns == {
        "run_id",
        "robot_id",
        SLICE_COLUMN,
        "bucket_ts",
        *value_columns,
    }


def test_interpolates_gaps_per_channel_across_hour_boundary(table):
    def make_reading(second: int, temp: float | None, current: float | None) -> dict:
        fields = {"motor_temp": temp, "motor_current": current, "battery_pct": None}
        return reading(second, run_id=None, **fields)

    rows = [
        make_reading(3590, 30.0, None),
        make_reading(3595, math.nan, 1.0),
        make_reading(3600, None, math.inf),
        *[make_reading(3605, 33.0, 2.0)] * 2,
        make_reading(3905, 93.0, None),
        make_reading(3910, None, 5.0),
        reading(3600, robot_id=None),
        reading(3600, ts=None),
    ]
    telemetry_df = table("telemetry", rows)
    points = {
        (row.channel, (row.bucket_ts - T0) // 1000): (
            round(row.value, 9),
            row.n_readings,
        )
        for row in resample(telemetry_df).collect()
    }
    n_readings = {3590: 1, 3605: 2, 3905: 1}
    assert points == {
        ("motor_temp", second): (30 + (second - 3590) / 5, n_readings.get(second, 0))
        for second in range(3590, 3910, 5)
    } | {
        ("motor_current", 3595): (1.0, 1),
        ("motor_current", 3600): (1.5, 0),
        ("motor_current", 3605): (2.0, 2),
        ("motor_current", 3910): (5.0, 1),
    }
    [trend] = channel_trends(telemetry_df).collect()
    assert trend == pytest.approx((None, "R1", "motor_temp", 64, 0.2, 30.0, 12.0))


def test_empty_telemetry_returns_no_trends(table):
    assert channel_trends(table("telemetry", [])).collect() == []
