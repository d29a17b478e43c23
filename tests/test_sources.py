import json
import math
import os

import pytest

from aislewatch.channels import DEFAULT_LIMITS
from aislewatch.jobs.site_setup import load_site
from aislewatch.operators.overviews import arrivals_per_hour
from aislewatch.sources import config_files
from aislewatch.sources.history import describe_history
from aislewatch.sources.reports import Report, read_index
from aislewatch.sources.tables import scan_table
from aislewatch.sources.versioned import VersionedTable
from tests.builders import at, numbered, reading, write_rows
from tests.comparison import collect_rows


def make_config_files_df(table, kind: str, *bodies: object):
    texts = [
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    ]
    return table(
        "config_files", numbered(({"kind": kind, "body": t} for t in texts), "file_id")
    )


def test_scan_skips_empty_files_without_deleting_them(spark, tmp_path):
    rows = numbered([reading(0), reading(3600), reading(3601)])
    write_rows(
        tmp_path / "telemetry/old/a.parquet", "telemetry", rows[:1], without=("run_id",)
    )
    write_rows(tmp_path / "telemetry/day=2/hour=9/b.parquet", "telemetry", rows[1:])
    empty_file = tmp_path / "telemetry/old/interrupted.parquet"
    empty_file.touch()

    scan = scan_table(spark, str(tmp_path), "telemetry")
    assert scan.n_skipped_files == 1 and empty_file.exists()
    assert [row.run_id for row in sorted(scan.rows.collect())] == [None, "run", "run"]
    hourly_arrivals = sorted(arrivals_per_hour(scan.rows).collect())
    assert [(str(row.received_day), *row[1:]) for row in hourly_arrivals] == [
        ("2027-01-15", 8, 1, 1, at(0), at(0)),
        ("2027-01-15", 9, 2, 1, at(3600), at(3601)),
    ]


def test_scan_returns_no_rows_without_usable_files(spark, tmp_path):
    assert scan_table(spark, str(tmp_path), "anomalies").rows.isEmpty()
    (tmp_path / "anomalies").mkdir()
    (tmp_path / "anomalies/interrupted.parquet").touch()
    assert scan_table(spark, str(tmp_path), "anomalies").rows.isEmpty()


def test_replace_returns_only_new_rows_and_retains_old_files(table, tmp_path):
    def replace_with(*types: str) -> list[str]:
        df = table("anomalies", [{"type": name} for name in types])
        stored_df = VersionedTable(str(tmp_path), df.schema, ["type"]).replace(df)
        return sorted(row.type for row in stored_df.collect())

    assert replace_with("a/b", "c", "c") == ["a/b", "c", "c"]
    first_version_files = set(tmp_path.rglob("type=*/*.parquet"))
    assert replace_with("a/b", "d") == ["a/b", "d"]
    assert replace_with() == []
    assert first_version_files and all(file.exists() for file in first_version_files)


def test_unreadable_table_does_not_block_other_tables(spark, tmp_path):
    write_rows(
        tmp_path / "telemetry/old.parquet",
        "telemetry",
        [reading(0)],
        without=("run_id",),
    )
    write_rows(
        tmp_path / "telemetry/new.parquet",
        "telemetry",
        [reading(1)],
        without=("theta",),
    )
    (tmp_path / "telemetry/interrupted.parquet").touch()
    (tmp_path / "injected_faults/nested").mkdir(parents=True)
    write_rows(
        tmp_path / "predictions/good.parquet", "predictions", [{"robot_id": "R1"}]
    )
    # Deliberately corrupted for the test.
    (tmp_path / "predictions/bad.parquet").write_text("not a Parquet file")

    session = spark.newSession()
    assert sorted(describe_history(session, str(tmp_path)).collect()) == [
        ("anomalies", "absent", None, None, None),
        ("injected_faults", "absent", None, None, None),
        ("predictions", "unreadable", None, None, None),
        ("telemetry", "loaded", 19, 2, 1),
    ]
    assert session.sql("SELECT count(theta) FROM telemetry").first() == (1,)


def test_only_finite_numbers_override_default_limits(table):
    thresholds = {
        "motor_temp_threshold_c": 60,
        "motor_current_threshold_a": "3.0",
        "battery_low_threshold_pct": math.nan,
    }
    config_df = make_config_files_df(table, "thresholds", thresholds)
    assert config_files.get_active_limits(config_df) == {
        **DEFAULT_LIMITS,
        "motor_temp": 60.0,
    }


def test_limits_fall_back_to_defaults_when_latest_file_is_malformed_or_missing(table):
    valid = '{"motor_temp_threshold_c": 60}'
    truncated = '{"motor_temp_threshold_c": 7'
    config_df = make_config_files_df(table, "thresholds", valid, truncated)
    assert config_files.get_active_limits(config_df) == DEFAULT_LIMITS
    assert config_files.get_active_limits(config_df.limit(0)) == DEFAULT_LIMITS


def test_nominal_settings_use_latest_readable_experiment(table):
    config = {
        "health_channels_nominal": {
            "motor_temp": {"nominal_c": 40, "noise_std_c": "low"}
        }
    }
    config_df = make_config_files_df(table, "experiment", {}, config, "[1]", None)
    assert config_files.nominal_settings(config_df) == {"temp_mean": 40.0}


GRAPH = {
    "nodes": [
        {"id": "A", "x": 9, "y": 9},
        {"id": "B", "x": 3, "y": 4},
        {"id": "A", "x": 0, "y": 0},
    ],
    "edges": [
        {"id": "A-B", "from": "A", "to": "B", "capacity": 1, "length": 5},
        17,
        {"id": "A-B", "from": "B", "to": "A", "length": 2},
        {"id": "A-Z", "from": "A", "to": "Z", "length": 1},
        {"id": "B-B", "from": "B", "to": "B", "capacity": "two", "length": -1},
    ],
}


def test_graph_edges_returns_every_edge_with_usable_flag(table):
    edges = sorted(
        config_files.graph_edges(
            make_config_files_df(table, "graph", GRAPH, '{"edges": [{')
        ).collect()
    )
    assert [edge.usable for edge in edges] == [True, False, True, False, False]
    assert edges[0] == (0, 0, "A-B", "A", "B", 1, 5.0, 0.0, 0.0, 3.0, 4.0, True)
    assert edges[4].capacity is None


def test_loads_config_from_json_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="map file"):
        load_site(spark, str(tmp_path))
    (tmp_path / "hall_graph.json").write_text(json.dumps(GRAPH, indent=2))
    for age, name in enumerate(["thresholds.json", "old_thresholds.json"]):
        (tmp_path / name).write_text(
            json.dumps({"battery_low_threshold_pct": 15 - age})
        )
        os.utime(tmp_path / name, (0, 1_000_000 - age))

    distances = collect_rows(load_site(spark, str(tmp_path)).distances())
    assert sorted(row["distance_m"] for row in distances) == [0, 0, 5, 5]
    limits = config_files.get_active_limits(
        config_files.read_config_files(spark, str(tmp_path))
    )
    assert limits["battery_pct"] == 15


def test_report_index_upserts_entries_and_resets_when_corrupt(spark, tmp_path):
    def upsert_summary(evaluation_id: str, value: float) -> list[tuple]:
        Report(spark, str(tmp_path), evaluation_id, "test").file_summary(
            {"stage": {"f1": value}}
        )
        entries = read_index(spark, str(tmp_path))
        return [
            (entry["evaluation_id"], entry["summary"]["stage"]["f1"])
            for entry in entries
        ]

    assert upsert_summary("first", 0.5) == [("first", 0.5)]
    assert upsert_summary("second", math.nan) == [("first", 0.5), ("second", None)]
    assert "NaN" not in (tmp_path / "index.json").read_text()
    assert upsert_summary("first", 1) == [("second", None), ("first", 1)]
    (tmp_path / "index.json").write_text('[{"evaluation_id": ')
    assert upsert_summary("third", 0) == [("third", 0)]


@pytest.mark.parametrize("evaluation_id", ["", "..", "../elsewhere"])
def test_report_rejects_empty_or_path_traversal_evaluation_id(
    spark, tmp_path, evaluation_id
):
    with pytest.raises(ValueError):
        Report(spark, str(tmp_path), evaluation_id, "test")
