"""Test the named queries on small synthetic datasets against hand-computed results."""

import json
import math

import pytest

from aislewatch.plans import named_queries
from aislewatch.vocabulary import RobotStatus
from tests.builders import EDGES, NODES, at, numbered, reading, write_tables
from tests.comparison import assert_same_rows

# A right triangle with an edge along each short side, a repair node, and an isolated node.
TRIANGLE = {
    "graph_nodes": [
        {"node_id": node_id, "x": x, "y": y, "kind": kind}
        for node_id, x, y, kind in [
            ("A", 0, 0, None),
            ("B", 30, 0, "dock"),
            ("C", 30, 40, "repair"),
            ("D", 30, 43, "dock"),
        ]
    ],
    "graph_edges": [
        {
            "edge_id": a + b,
            "from_node": a,
            "to_node": b,
            "length_m": length,
            "capacity": capacity,
        }
        for a, b, length, capacity in [
            ("A", "B", 30, 1),
            ("B", "C", 40, None),
            ("A", "A", 5, 2),
        ]
    ],
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a named query and compares selected columns to expected rows."""

    def check_query(
        query: str, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        logs = {
            name: numbered(tables.get(name, [])) for name in ("telemetry", "anomalies")
        }
        result_df = named_queries()[query](
            spark, write_tables(tmp_path / query, **tables | logs)
        )
        cols = columns.split()
        assert_same_rows(
            result_df.select(cols), [dict(zip(cols, row)) for row in expected]
        )

    return check_query


def make_run(*robot_ids: str, **fields) -> dict:
    fleet = [{"robot_id": robot_id, "start_node": "A"} for robot_id in robot_ids]
    return {"run_id": "run", "run_kind": "fleet", "fleet": fleet, **fields}


def make_alert(
    second: float, alert_type: str | None, robot_id: str | None = "R1", **fields
) -> dict:
    timestamps = {"ts": at(second), "received_ts": at(second)}
    return {
        **timestamps,
        "type": alert_type,
        "run_id": "run",
        "robot_id": robot_id,
        **fields,
    }


def make_fault(robot_id: str | None, **fields) -> dict:
    return {"run_id": "run", "robot_id": robot_id, **fields}


def test_crossing_counts_use_inclusive_60s_window(check):
    temps = {0: 46.0, 30: 45.0, 31: math.inf, 60: 46.0, 60.001: 46.0}
    rows = [reading(second, motor_temp=temp) for second, temp in temps.items()]
    expected = list(enumerate([1, 1, 1, 2, 2, 3]))
    check("crossing_counts", "msg_id n_temp", expected, telemetry=[*rows, rows[-1]])


def test_poses_are_extrapolated_to_next_message_capped_at_3s(check):
    rows = [
        reading(59, v_lin=2.0, v_ang=0.5),
        reading(61, v_lin=2.0, theta=math.pi, v_ang=None),
        reading(100, v_lin=math.nan),
        reading(101, robot_id=None),
    ]
    expected = [
        (0, 2.0, 54.0, 0.0, 1.0),
        (1, 3.0, 44.0, 0.0, math.pi),
        (2, 1.0, None, None, 0.0),
    ]
    check(
        "pose_extrapolation",
        "msg_id dt_s est_x est_y est_theta",
        expected,
        telemetry=rows,
    )


def test_task_state_is_derived_from_goal_motion_and_position(check):
    steps = [(0, "B", 50), (5, "B", 50), (5.001, "B", 50), (6, "A", 50)]
    steps += [(7, None, 0.4), (8, None, 0.5)]
    rows = [
        reading(second, goal_node=goal, x=x, v_lin=0.02) for second, goal, x in steps
    ]
    states = ["moving", "moving", "blocked", "moving", "charging", "idle"]
    expected = [
        (msg_id, state, state == "moving") for msg_id, state in enumerate(states)
    ]
    graph = {"graph_nodes": NODES, "graph_edges": EDGES}
    check(
        "task_state_audit",
        "msg_id derived_state agrees",
        expected,
        telemetry=rows,
        **graph,
    )


def test_edge_capacity_is_checked_per_window(check):
    visits = [(0, "R1"), (4.999, "R2"), (5, "R3"), (6, "R3")]
    rows = [
        reading(s, robot_id=r, current_edge=e)
        for s, r in visits
        for e in ("AB", "BC", "AA")
    ]
    columns = "edge_id n_robots single_lane"
    check("edge_over_capacity", columns, [("AB", 2, True)], telemetry=rows, **TRIANGLE)


def test_fleet_includes_only_robots_seen_in_last_15s(check):
    rows = [
        reading(4.999, robot_id="R0"),
        reading(5, robot_id="R1", motor_temp=56.0),
        reading(20, robot_id="R2", goal_node="B"),
        reading(20, robot_id="R2", goal_node=None),
        *(
            reading(20, robot_id=r, goal_node=g)
            for r, g in [("R3", "shop"), ("R4", "bay")]
        ),
        *(reading(20, robot_id=robot) for robot in ("R5", "R6", "r7", "")),
    ]
    run = make_run(
        "R1", "R2", repair_node="shop", reserve_node="bay", tasks=[{"robot_id": "R1"}]
    )
    decommission_action = {"run_id": "run", "robot_id": "R6", "command": "decommission"}
    tables = {
        "telemetry": rows,
        "experiments": [run],
        "operator_actions": [decommission_action],
    }

    latest_records = [(msg_id, msg_id == 1) for msg_id in (1, 3, 4, 5, 6, 8)]
    check("fleet_snapshot", "msg_id health_anomaly", latest_records, **tables)
    status_names = [
        "BROKEN_DOWN",
        "RESERVE",
        "IN_REPAIR",
        "BACK_IN_RESERVE",
        "IN_SERVICE",
    ]
    statuses = [(f"R{i}", RobotStatus[name]) for i, name in enumerate(status_names, 1)]
    check("fleet_status", "robot_id status", statuses, **tables)
    check("fleet_counts", "n_real n_synthetic n_live", [(7, 1, 7)], **tables)


def test_reserves_are_ranked_in_fleet_order_and_return_commands_target_reserve_node(
    check,
):
    runs = [
        make_run("R3", "R1", "R3", "R2", tasks=[{"robot_id": "R1"}], reserve_node="bay")
    ]
    check(
        "reserve_robots",
        "robot_id reserve_rank",
        [("R3", 1), ("R2", 2)],
        experiments=runs,
    )
    commands = [
        ("R1", "return_to_service"),
        ("SIM1", "return_to_service"),
        ("R2", "decommission"),
    ]
    actions = [
        {"run_id": "run", "robot_id": robot, "command": cmd} for robot, cmd in commands
    ]
    tables = {"experiments": runs, "operator_actions": actions}
    check("return_commands", "robot_id target_node", [("R1", "bay")], **tables)


def test_active_alerts_expire_after_8s_and_recent_alerts_are_limited_to_15_rows(check):
    alerts = [
        *[make_alert(2, "livelock", "R9")] * 14,
        make_alert(3, "deadlock", None, current_edge="AB", robots=["R1", "R2", None]),
        make_alert(4, "livelock"),
        make_alert(10, "salute"),
    ]
    active = [
        ("AB", "deadlock", at(11)),
        ("R2", "deadlock", at(11)),
        ("R1", "livelock", at(12)),
    ]
    check("active_alerts", "subject_id type expires_ts", active, anomalies=alerts)
    recent = [(rank, 16 - rank) for rank in range(1, 16)]
    check("recent_alerts", "recency msg_id", recent, anomalies=alerts)


def test_mission_euclidean_and_route_distances(check):
    goals = {"R1": ["nowhere", "C", "C"], "R2": ["C", "D"]}
    tasks = [
        {"robot_id": robot, "goal_sequence": sequence}
        for robot, sequence in goals.items()
    ]
    tables = {"experiments": [make_run("R1", "R2", tasks=tasks)], **TRIANGLE}
    long_leg_timeout_s = 50 / 0.15 + 20
    legs = [("R1", 1, 50.0, long_leg_timeout_s), ("R1", 2, 0.0, 60.0)]
    legs += [("R2", 0, 50.0, long_leg_timeout_s), ("R2", 1, 3.0, 60.0)]
    check("mission_legs", "robot_id goal_pos distance_m timeout_s", legs, **tables)
    routes = [("R1", 0, 50.0, 70.0), ("R2", 1, 53.0, None)]
    check(
        "mission_route_lengths",
        "robot_id n_unreachable straight_m route_m",
        routes,
        **tables,
    )
    adjacency = [("A", "B", 2), ("A", "A", 2), ("B", "A", 1)]
    check("routable_adjacency", "node_id neighbor_id degree", adjacency, **tables)


def test_detection_scores_cover_only_configured_fleet(check):
    alerts = [
        make_alert(1, "salute", robot) for robot in ("R1", "R1", "R3", "R4", "outsider")
    ]
    tables = {
        "experiments": [
            make_run("R1", "R2", "R3", "R4", "R5", run_kind="load", num_robots=5)
        ],
        "injected_faults": [make_fault("R1"), make_fault("R1"), make_fault("R2")],
        "anomalies": alerts,
    }
    by_robot = [(f"R{i}", i < 3, i in (1, 3, 4), False) for i in range(1, 6)]
    check(
        "detection_per_robot", "robot_id has_fault detected warned", by_robot, **tables
    )
    metric_cols = "tp fp fn tn precision recall f1"
    metrics = (1, 2, 1, 1, 1 / 3, 0.5, 0.4)
    by_detector = [("salute", *metrics), ("previsione", 0, 0, 2, 3, None, 0.0, None)]
    check("detection_scores", f"detector {metric_cols}", by_detector, **tables)
    check(
        "scores_by_load",
        f"num_robots n_runs {metric_cols}",
        [(5, 1, *metrics)],
        **tables,
    )


def test_latency_is_measured_to_first_response_within_timeout(check):
    faults = [
        make_fault(robot, start_ts=at(10), end_ts=at(20))
        for robot in ("R1", "R1", "R2")
    ]
    alerts = [
        make_alert(9, "salute", received_ts=at(11)),
        make_alert(10, "salute", received_ts=at(14)),
        make_alert(12, "salute", received_ts=at(13)),
        make_alert(12, "salute", "R2", received_ts=at(40.001)),
    ]
    expected = [("R1", 2, 3.0), ("R2", None, None)]
    columns = "robot_id alert_msg_id latency_s"
    check(
        "onset_alert_latency",
        columns,
        expected,
        injected_faults=faults,
        anomalies=alerts,
    )

    rows = [
        reading(s, robot_id=r, motor_current=2.2)
        for s in (0, 1, 2)
        for r in ("R1", "R2")
    ]
    rows += [
        reading(22, goal_node="shop"),
        reading(22.001, robot_id="R2", goal_node="shop"),
    ]
    tables = {"telemetry": rows, "experiments": [make_run(repair_node="shop")]}
    check(
        "dispatch_latency", "robot_id latency_s", [("R1", 20.0), ("R2", None)], **tables
    )


def test_throughput_is_compared_to_target_rate(check):
    runs = [make_run(num_robots=2, hz=2.0, duration_s=2.0), make_run(run_id="silent")]
    columns = "n_msgs achieved_msgs_s ratio overloaded"
    expected = [(6, 3.0, 0.75, True)]
    check(
        "throughput_by_run",
        columns,
        expected,
        experiments=runs,
        telemetry=[reading(0)] * 6,
    )


def test_series_are_resampled_interpolated_and_fitted(check):
    missing = {"motor_current": None, "battery_pct": math.nan}
    rows = [
        reading(s, motor_temp=t, **missing) for s, t in [(0, 29), (4, 31), (55, 41)]
    ]
    points = [(at(5 * n), 30.0 + n, {0: 2, 11: 1}.get(n, 0)) for n in range(12)]
    after_gap = reading(360, motor_temp=9, **missing)
    expected = [*points, (at(360), 9.0, 1)]
    check(
        "resample_5s",
        "bucket_ts value n_readings",
        expected,
        telemetry=[*rows, after_gap],
    )
    columns = "n_points slope_per_s intercept endpoint_slope_per_min"
    check("channel_trends", columns, [(12, 0.2, 30.0, 12.0)], telemetry=rows)


def test_malformed_config_files_are_not_partially_loaded(check):
    experiment = {
        "fleet": [{"robot_id": "R1"}, {"robot_id": "R2"}, {}],
        "tasks": [
            {"robot_id": "R1", "goal_sequence": goals} for goals in (["A"], ["B"])
        ],
        "fault_schedule": [{"robot_id": "R2"}, {"robot_id": "R2"}, {}],
    }
    # The malformed JSON bodies are synthetic: a misplaced brace leaves keys outside the object.
    bodies = [
        ("experiment", json.dumps(experiment)),
        ("experiment", json.dumps(experiment) + ', "tasks": []'),
        ("graph", '{"nodes": [{"id": "A"}], "edges": [{"id": "AA"}]}, "edges": []'),
        (
            "thresholds",
            '{"motor_temp_threshold_c": 90}, "battery_low_threshold_pct": 5',
        ),
    ]
    files = numbered([{"kind": kind, "body": body} for kind, body in bodies], "file_id")
    expected = [("R1", ["A"], 0), ("R2", None, 2), (None, None, 0)]
    check(
        "load_experiment_files",
        "robot_id goal_sequence n_faults",
        expected,
        config_files=files,
    )
    check("load_graph_files", "file_id", [], config_files=files)
    check(
        "effective_thresholds", "motor_temp_threshold_c", [(55.0,)], config_files=files
    )


def test_telemetry_overviews(check):
    rows = [
        reading(0, motor_temp=30.0, motor_current=1.0, battery_pct=19.0),
        reading(1, motor_temp=40.0, motor_current=math.nan, battery_pct=20.0),
        reading(2, robot_id=None, motor_temp=None, motor_current=3.0, battery_pct=5.0),
    ]
    columns = "n_msgs n_robots avg_current busiest_robot busiest_msgs"
    check("telemetry_overview", columns, [(3, 1, 2.0, "R1", 2)], telemetry=rows)
    check(
        "robot_avg_temp",
        "robot_id avg_temp",
        [("R1", 35.0), (None, None)],
        telemetry=rows,
    )
    check("low_battery_latest", "recency msg_id", [(1, 2), (2, 0)], telemetry=rows)
    tables = {
        "telemetry": rows,
        "injected_faults": [
            *[make_fault("R1")] * 3,
            make_fault("R2"),
            make_fault(None),
        ],
    }
    expected = [("R1", 3, 6, 35.0), ("R2", 1, 0, None)]
    check("faults_with_temp", "robot_id n_faults n_pairs avg_temp", expected, **tables)


def test_alert_overviews(check):
    robots = ("R1", "R1", "R2", "R2", "R3")
    alerts = [
        make_alert(0, "salute", robot, threshold_reasons=["motor_temp"] * 2)
        for robot in robots
    ]
    alerts += [
        make_alert(0, "deadlock", None, current_edge=edge)
        for edge in ("AB", "AB", None)
    ]
    by_type = [("salute", 5, 3, 5, 0), ("deadlock", 3, 0, 0, 0)]
    columns = "type n_alerts n_robots n_motor_temp n_motor_current"
    check("anomaly_counts_by_type", columns, by_type, anomalies=alerts)
    ranks = [("R1", 1), ("R2", 1), ("R3", 3)]
    check("temp_alerts_per_robot", "robot_id alert_rank", ranks, anomalies=alerts)
    by_edge = [("AB", 2, 1), (None, 1, None)]
    columns = "current_edge n_alerts capacity"
    check("deadlocks_per_edge", columns, by_edge, anomalies=alerts, **TRIANGLE)


def test_fault_and_prediction_overviews(check):
    ramp = {"fault_type": "deriva_termica", "start_time_s": 1.0, "end_time_s": 11.0}
    faults = [
        make_fault("R1", **ramp, params={"plateau_temp_c": 80.0}),
        make_fault("R2", fault_type="other"),
    ]
    by_type = [
        (None, 2, 10.0, False),
        ("deriva_termica", 1, 10.0, True),
        ("other", 1, None, False),
    ]
    columns = "fault_type n_faults avg_duration_s most_frequent"
    check("fault_overview", columns, by_type, injected_faults=faults)
    check("thermal_fault_plateaus", "plateau_temp_c", [(80.0,)], injected_faults=faults)

    forecasts = [
        {
            "robot_id": robot,
            "channel": "motor_temp",
            "current_value": value,
            "lead_time_s": lead,
        }
        for robot, value, lead in [
            ("R2", 60.0, -5.0),
            ("R1", 70.0, -5.0),
            ("R1", math.nan, 300.0),
        ]
    ]
    expected = [(channel, 3, 2, 65.0, 2, "R1") for channel in ("motor_temp", None)]
    columns = "channel n_predictions n_robots avg_value n_urgent urgent_robot"
    check("prediction_overview", columns, expected, predictions=forecasts)
