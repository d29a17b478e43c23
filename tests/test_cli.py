"""End-to-end CLI tests in which each job reads the output of the previous one."""

import csv
import json
from collections import Counter

import pytest

from aislewatch import schemas
from aislewatch.cli import main
from aislewatch.jobs.fleet_store import FleetStateStore
from aislewatch.jobs.forest_training import load_forest
from aislewatch.sources.reports import read_index
from aislewatch.sources.tables import read_parquet, read_table
from tests.builders import T0, at, numbered, raw, reading, write_rows

GRAPH = {
    "nodes": [{"id": "A", "x": 0, "y": 0}, {"id": "B", "x": 100, "y": 0}],
    "edges": [{"id": "A-B", "from": "A", "to": "B", "length": 100}],
}
RUN = {
    "run_id": "run",
    "start_ts": T0,
    "repair_node": "A",
    "fleet": [{"robot_id": f"R{i}"} for i in (1, 5)],
    "tasks": [{"robot_id": "R1", "goal_sequence": ["B"]}],
}


def make_anomalous_telemetry(start_s: int = 0) -> list[dict]:
    """Build messages where R1 overheats, R2 livelocks, R3 and R4 deadlock, and R5 is an outlier."""
    rows = []
    for second in range(0, 100, 2):
        rows.append(reading(second, x=second / 2, motor_temp=35 + second / 4))
        rows.append(reading(second, robot_id="R2"))
    rows.append(reading(85, robot_id="R3", task_state="blocked"))
    rows.append(reading(95, robot_id="R4", task_state="blocked"))
    outlier = {
        "motor_temp": 44.0,
        "motor_current": 0.2,
        "v_lin": 2.0,
        "min_obstacle_dist": 0.1,
    }
    rows.append(reading(96, robot_id="R5", **outlier))
    rows = [
        row | dict.fromkeys(["ts", "received_ts"], row["ts"] + start_s * 1000)
        for row in rows
    ]
    fault = {"robot_id": "R1", "run_id": "run", "start_ts": at(0), "end_ts": at(99)}
    return numbered(
        [*[raw("telemetry", row) for row in rows], raw("injected_faults", fault)]
    )


def run(base_dir, command: str, *args: str, **paths: str) -> None:
    main(
        [
            command,
            *args,
            *[f"--{flag}={base_dir / path}" for flag, path in paths.items()],
        ]
    )


def run_streaming_command(base_dir, command: str, **paths: str) -> None:
    run(
        base_dir,
        command,
        "--until=end",
        source="topics",
        checkpoints=f"progress/{command}",
        **paths,
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Run the detect and persist jobs on one shift of telemetry and return the base directory."""
    base_dir = tmp_path_factory.mktemp("site")
    (base_dir / "config").mkdir()
    (base_dir / "config/graph.json").write_text(json.dumps(GRAPH))
    (base_dir / "config/thresholds.json").write_text('{"motor_temp_threshold_c": 58}')
    write_rows(
        base_dir / "topics/robots/shift.parquet",
        "topic_messages",
        make_anomalous_telemetry(),
    )
    write_rows(base_dir / "history/experiments.parquet", "experiments", [RUN])
    run_streaming_command(
        base_dir, "detect", output="topics", config="config", model="model"
    )
    run_streaming_command(base_dir, "persist", history="history")
    return base_dir


def test_all_four_alert_types_are_persisted(spark, site):
    alerts = read_table(spark, str(site / "history"), "anomalies").collect()
    events = [
        (alert.type, alert.robot_id) for alert in alerts if alert.type != "salute"
    ]
    assert Counter(events) == {
        ("previsione", "R1"): 1,
        ("livelock", "R2"): 1,
        ("deadlock", None): 1,
    }
    breach_timestamps = sorted(alert.ts for alert in alerts if alert.threshold_reasons)
    assert breach_timestamps == [at(94), at(96), at(98)]
    by_type_and_robot = {(alert.type, alert.robot_id): alert for alert in alerts}
    assert by_type_and_robot["previsione", "R1"].critical_threshold == 58
    assert by_type_and_robot["livelock", "R2"].window_end == "2027-01-15T08:01:00.000Z"
    forest_only_alert = by_type_and_robot["salute", "R5"]
    assert (forest_only_alert.threshold_reasons, forest_only_alert.if_anomaly) == (
        [],
        1,
    )


def test_downstream_jobs_consume_published_topics(spark, site):
    run_streaming_command(site, "track-fleet", history="history", output="fleet")
    state_df = FleetStateStore(str(site / "fleet"), str(site / "history")).read(spark)
    assert {row.robot_id for row in state_df.filter("health_anomaly").collect()} == {
        "R1",
        "R5",
    }

    run_streaming_command(site, "route-alerts", output="routes")
    run_streaming_command(site, "validate", output="checked")
    run_streaming_command(site, "forecast-loop", output="looped")
    tables = (
        "routes/freeze",
        "routes/repair",
        "routes/dashboard",
        "checked/clean",
        "looped",
    )
    row_counts = [
        read_parquet(spark, str(site / name), schemas.ARRIVAL_SCHEMA).count()
        for name in tables
    ]
    assert row_counts == [3, 1, 3, 103, 3]


def test_forecasts_are_queryable_with_sql(site, capsys):
    run(site, "forecast", history="history", output="history/predictions")
    run(
        site,
        "sql",
        "SELECT robot_id, channel FROM predictions",
        history="history",
        output="sql",
    )
    assert '[{"robot_id":"R1","channel":"motor_temp"}]' in capsys.readouterr().out
    run(site, "catalog", history="history")
    assert capsys.readouterr().out.count("loaded") == 4


def test_backfill_and_repair_decisions_are_idempotent(spark, site):
    def read_latest_version(name: str) -> list:
        return spark.read.parquet(str(max((site / name).glob("version-*")))).collect()

    for _ in range(2):
        run(site, "backfill", history="history", config="config", output="rebuilt")
        run(site, "decide-repairs", history="history", output="commands")
        alert_counts = Counter(row.type for row in read_latest_version("rebuilt"))
        assert alert_counts == {
            "salute": 3,
            "previsione": 1,
            "livelock": 1,
            "deadlock": 1,
        }
        assert [row.robot_id for row in read_latest_version("commands")] == ["R1"]


def test_calibrates_thresholds_and_retrains_model_from_history(spark, site):
    run(site, "calibrate", history="history", output="next/thresholds.json")
    assert (
        json.loads((site / "next/thresholds.json").read_text())[
            "motor_temp_threshold_c"
        ]
        == 55
    )
    run(site, "train-forest", config="config", model="next/model")
    initial_model = load_forest(spark, str(site / "next/model"))
    run(site, "retrain-forest", history="history", model="next/model")
    assert load_forest(spark, str(site / "next/model")).cutoff != initial_model.cutoff


def test_both_reports_are_indexed_and_export_csv_tables(spark, site):
    for kind in ("effectiveness", "efficiency"):
        run(
            site,
            kind,
            f"--evaluation-id=nightly-{kind}",
            history="history",
            reports="reports",
        )
    effectiveness, efficiency = read_index(spark, str(site / "reports"))
    assert effectiveness["summary"]["detection"]["f1"] == 1
    assert efficiency["summary"]["throughput"]["max_achieved_msgs_s"] is None

    tables = {
        file.parent.name: file
        for entry in (effectiveness, efficiency)
        for file in (site / "reports" / entry["tables"]).glob("*/*.csv")
    }
    assert len(tables) == 9
    summary = csv.DictReader(tables["detection_summary"].read_text().splitlines())
    assert {"metric": "tn", "value": "4.0"} in summary
    assert tables["scalability"].read_text().startswith("num_robots,n_runs,")


def test_ask_and_examine_use_chat_endpoint(site, monkeypatch, capsys):
    # Stub the model to return the same SQL statement for every request.
    statement = "SELECT count(DISTINCT robot_id) FROM telemetry"
    monkeypatch.setattr(
        "aislewatch.cli.ChatEndpoint", lambda *args: lambda messages: statement
    )
    chat_args = "--endpoint=https://models.example/chat", "--model-name=tiny"
    run(site, "ask", "How many robots?", *chat_args, history="history", output="asked")
    assert "|ok " in capsys.readouterr().out

    (site / "exam.json").write_text(
        '{"question": "How many?", "reference_sql": "SELECT 5"}'
    )
    paths = {"history": "history", "reports": "examined", "exam": "exam.json"}
    run(site, "examine", *chat_args, "--evaluation-id=trial", **paths)
    assert "|correct|1.0 " in capsys.readouterr().out


def test_fault_injected_history_can_be_calibrated_and_queried(site, capsys):
    request = {
        "request_id": 1,
        "run_id": "run",
        "robot_id": "R1",
        "fault_type": "spike_corrente",
    }
    write_rows(site / "requests.parquet", "fault_requests", [request])
    run(
        site,
        "inject-faults",
        history="history",
        requests="requests.parquet",
        output="whatif",
    )
    run(site, "calibrate", history="whatif", output="whatif-thresholds.json")
    peaks_sql = "SELECT max(motor_current) a, max(params.peak_a) b FROM telemetry, injected_faults"
    run(site, "sql", peaks_sql, history="whatif", output="whatif-sql")
    assert '[{"a":4.5,"b":4.5}]' in capsys.readouterr().out


def test_new_checkpoints_append_to_existing_outputs_at_any_batch_size(
    spark, site, tmp_path
):
    """Process two identical shifts an hour apart: first as one file, then as one file per robot."""
    write_rows(
        tmp_path / "early/shift.parquet", "topic_messages", make_anomalous_telemetry()
    )
    for robot_id in ("R1", "R2", "R3", "R4", "R5"):
        rows = [
            row
            for row in make_anomalous_telemetry(3600)
            if f'"{robot_id}"' in row["payload"]
        ]
        write_rows(tmp_path / f"late/{robot_id}.parquet", "topic_messages", rows)
    config = {"config": site / "config"}
    jobs = {
        "detect": {"output": "topics", "model": site / "model", **config},
        "forecast-loop": {"output": "looped"},
        "repair-loop": {"output": "commands", "history": site / "history", **config},
        "validate": {"output": "checked"},
        "persist": {"history": "history"},
    }
    tables = [
        "topics/anomalies",
        "topics/fleet_state",
        "looped",
        "commands",
        "checked",
        "history",
    ]

    def run_jobs_and_count_rows(shift: str, *options: str) -> list[int]:
        for command, paths in jobs.items():
            stream_paths = {
                "source": shift,
                "checkpoints": f"progress/{shift}/{command}",
            }
            run(tmp_path, command, "--until=end", *options, **stream_paths, **paths)
        return [
            read_parquet(spark, f"{tmp_path}/{n}", schemas.ARRIVAL_SCHEMA).count()
            for n in tables
        ]

    counts = run_jobs_and_count_rows("early")
    assert all(counts) and run_jobs_and_count_rows("late", "--max-batch=1") == [
        2 * n for n in counts
    ]


def test_named_query_result_is_written_to_parquet(spark, small_data_dir, tmp_path):
    run(
        tmp_path,
        "query",
        "telemetry_overview",
        f"--data={small_data_dir}",
        output="overview",
    )
    assert spark.read.parquet(str(tmp_path / "overview")).first().n_msgs > 0
