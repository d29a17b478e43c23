"""Compare named queries with their reference SQL and check for query plan regressions."""

import pytest

from aislewatch.plans import named_queries
from aislewatch.plans.sql import has_sql_file, load_sql
from tests import builders
from tests.comparison import assert_same_rows, get_query_plan, run_duckdb_query

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_file(name)]

ORDER_SENSITIVE = [
    "crossing_counts",
    "deadlocks",
    "dist_to_goal",
    "pose_extrapolation",
    "task_state_audit",
    "resample_5s",
    "channel_trends",
    "fleet_snapshot",
    "fleet_counts",
    "low_battery_latest",
    "telemetry_overview",
]

EXTREME_TIMES = [
    builders.T0,
    -(2**63),
    1 - 2**63,
    -(2**62),
    2**62,
    2**63 - 1,
    2**63 - 1,
]

# These queries return fixed-shape results or run jobs whose control flow depends on input rows.
EMPTY_INPUT_SAFE_QUERIES = [
    "anomaly_backfill",
    "calibration_feedback",
    "effectiveness_report",
    "efficiency_report",
    "failure_forecast_job",
    "fault_overview",
    "fleet_state_store",
    "nearest_edge",
    "prealert_stream",
    "prediction_overview",
    "risk_board",
    "telemetry_overview",
]


@pytest.fixture(scope="module")
def unruly_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("unruly"),
        telemetry=builders.generate_edge_case_telemetry(seed=1),
        graph_nodes=builders.NODES,
        graph_edges=builders.EDGES,
    )


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    rows = [builders.reading(0, ts=ts, motor_current=2.2) for ts in EXTREME_TIMES]
    return builders.write_tables(
        tmp_path_factory.mktemp("extreme"),
        telemetry=builders.numbered(rows),
        graph_nodes=builders.NODES,
        graph_edges=builders.EDGES,
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", ORDER_SENSITIVE)
def test_matches_reference_sql_on_edge_case_telemetry(spark, unruly_dir, name):
    assert_same_rows(
        QUERIES[name](spark, unruly_dir), run_duckdb_query(unruly_dir, load_sql(name))
    )


@pytest.mark.parametrize(
    "name", ["crossing_counts", "pose_extrapolation", "task_state_audit"]
)
def test_preserves_rows_with_sentinel_timestamps(spark, extreme_dir, name):
    rows = QUERIES[name](spark, extreme_dir).collect()
    assert sorted(row.msg_id for row in rows) == list(range(len(EXTREME_TIMES)))


def test_health_alerts_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(QUERIES["health_alerts"](spark, data_dir))
    assert "GreaterThan(motor_temp,55.0)" in plan
    assert "theta" not in plan


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
