"""Test the batch detectors on hand-written cases and against brute-force implementations."""

import math
import re

import pytest

from aislewatch.channels import DEFAULT_LIMITS
from aislewatch.operators.congestion import detect_deadlocks
from aislewatch.operators.health import build_fleet_state, health_alerts
from aislewatch.operators.livelock import detect_livelocks
from aislewatch.operators.prealert import detect_prealerts
from aislewatch.operators.site import Site
from tests import brute_force
from tests.builders import at, numbered, reading, generate_edge_case_telemetry
from tests.comparison import assert_same_rows, get_query_plan, collect_rows


def test_health_alerts_require_finite_readings_strictly_beyond_threshold(table):
    rows = [
        reading(0, motor_temp=92.0),
        reading(1, motor_temp=55.0, motor_current=2.5, battery_pct=20.0),
        reading(2, motor_temp=math.nan, motor_current=math.inf, battery_pct=-math.inf),
        reading(3, motor_temp=None, motor_current=2.6, battery_pct=19.0, robot_id=None),
        {"received_ts": at(4)},
    ]
    telemetry_df = table("telemetry", numbered(rows))
    reasons = {
        row.msg_id: row.threshold_reasons
        for row in health_alerts(telemetry_df).collect()
    }
    assert reasons == {0: ["motor_temp"], 3: ["motor_current", "battery_pct"]}
    flags = [
        row.health_anomaly for row in sorted(build_fleet_state(telemetry_df).collect())
    ]
    assert flags == [True, False, False, True, False]


def test_deadlock_requires_two_robots_blocked_on_same_edge(table):
    rows = [
        reading(12, robot_id="R2", task_state="blocked"),
        reading(29, robot_id="R1", task_state="blocked"),
        reading(29, robot_id="R1", task_state="blocked"),
        reading(13, robot_id="R3", task_state="Blocked"),
        reading(13, robot_id="R4", task_state="blocked", current_edge="elsewhere"),
    ]
    (alert,) = collect_rows(detect_deadlocks(table("telemetry", numbered(rows))))
    assert alert["robots"] == ["R1", "R2"]
    assert alert["window_start"].timestamp() * 1000 == at(10)


def test_moving_without_progress_emits_one_livelock_alert(table, corridor):
    stalled = [reading(3 * step) for step in range(60)]
    moving = [reading(3 * step, robot_id="R2", x=0.6 * step) for step in range(60)]
    idle = [reading(3 * step, robot_id="R3", task_state="idle") for step in range(60)]
    (alert,) = collect_rows(
        detect_livelocks(
            table("telemetry", numbered(stalled + moving + idle)), corridor
        )
    )
    assert (alert["robot_id"], alert["stall_duration_s"], alert["n_msgs"]) == (
        "R1",
        60.0,
        5,
    )
    assert alert["min_dist"] == alert["max_dist"] == 50.0


@pytest.mark.parametrize("seed", [2, 3])
def test_livelocks_match_brute_force_reference(table, corridor, seed):
    rows = generate_edge_case_telemetry(seed)
    telemetry_df = table("telemetry", rows)
    distances_df = corridor.with_dist_to_goal(telemetry_df).select(
        "msg_id", "dist_to_goal"
    )
    distances = dict(distances_df.collect())
    assert distances == pytest.approx(
        {r["msg_id"]: brute_force.corridor_distance(r) for r in rows}
    )
    expected = list(brute_force.livelocks(rows, distances))
    assert len(expected) > 50
    assert_same_rows(detect_livelocks(telemetry_df, corridor), expected)


def test_prealert_episode_ends_only_on_crossing_free_window_or_long_gap(table):
    def make_spikes(robot_id: str, *seconds: float) -> list[dict]:
        return [
            reading(second, robot_id=robot_id, motor_current=2.2) for second in seconds
        ]

    rows = [
        *make_spikes("unbroken", 0, 30, 60, 140, 141, 142),
        *make_spikes("rearmed", 0, 30, 60, 140, 141, 142),
        reading(120.001, robot_id="rearmed"),
        *make_spikes("restarted", 0, 30, 60, 150.001, 151, 152),
        *make_spikes("too slow", 0, 30, 60.001),
    ]
    alerts = (
        detect_prealerts(table("telemetry", numbered(rows)))
        .select("robot_id", "ts")
        .collect()
    )
    assert sorted(alerts) == [
        ("rearmed", at(60)),
        ("rearmed", at(142)),
        ("restarted", at(60)),
        ("restarted", at(152)),
        ("unbroken", at(60)),
    ]


def test_prealert_detection_handles_sentinel_timestamps(table):
    spikes = [reading(step, motor_current=2.2) for step in range(3)]
    sentinel_rows = [
        reading(0, motor_current=2.2, ts=ts) for ts in (-(2**63), 2**63 - 1)
    ]
    alerts_df = detect_prealerts(table("telemetry", numbered(spikes + sentinel_rows)))
    assert [alert.ts for alert in alerts_df.collect()] == [at(2)]


def test_soft_limits_are_derived_from_hard_limits(table):
    telemetry_df = table(
        "telemetry", numbered(reading(step, motor_temp=42.0) for step in range(3))
    )
    assert detect_prealerts(telemetry_df).isEmpty()
    (alert,) = detect_prealerts(
        telemetry_df, {**DEFAULT_LIMITS, "motor_temp": 50}
    ).collect()
    assert (alert.channel, alert.critical_threshold) == ("motor_temp", 50.0)


@pytest.mark.parametrize("seed", [2, 3])
def test_prealerts_match_brute_force_reference(table, seed):
    rows = generate_edge_case_telemetry(seed)
    expected = list(brute_force.prealerts(rows))
    assert len(expected) > 50
    assert_same_rows(detect_prealerts(table("telemetry", rows)), expected)


def test_large_graph_computes_shortest_paths_only_from_referenced_goals(table):
    nodes = [{"node_id": str(n), "x": n, "y": 0, "list_pos": n} for n in range(5_000)]
    edges = [
        {"from_node": str(n), "to_node": str(n + 1), "length_m": 2}
        for n in range(4_999)
    ]
    site = Site(table("graph_nodes", nodes), table("graph_edges", edges))
    goals_df = table(
        "telemetry", [{"goal_node": goal} for goal in ("0", "0", "nowhere", None)]
    )
    routes = site.distances(goals_df.select("goal_node")).collect()
    assert sorted(route.distance_m for route in routes) == list(range(0, 10_000, 2))


def test_livelocks_compute_distances_once_and_partition_by_robot_and_block(
    table, corridor, stored_plans
):
    alerts_df = detect_livelocks(
        table("telemetry", numbered(map(reading, range(0, 900, 5)))), corridor
    )
    assert len(alerts_df.collect()) == 1
    (distance_plan,) = [
        plan
        for plan in [*stored_plans, get_query_plan(alerts_df)]
        if "beyond_to_node" in plan
    ]
    assert distance_plan.partition("\n\n")[0].count("BroadcastHashJoin") == 4
    assert re.search(r"hashpartitioning\(robot_id#\d+, block#", distance_plan)
