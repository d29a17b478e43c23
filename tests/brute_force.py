"""Brute-force reference implementations of the order-dependent rules, to test the parallel ones."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import UTC, datetime


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def on_time(rows: list[dict], lateness_ms: int) -> list[dict]:
    return [
        row
        for row in rows
        if row.get("ts") and row["received_ts"] - row["ts"] <= lateness_ms
    ]


def sessionize(rows: list[dict]) -> Iterator[list[dict]]:
    """Split each robot's ordered rows into sessions at long gaps, forward-filling `run_id`."""
    valid_rows = [
        r for r in rows if r.get("robot_id") is not None and r.get("ts") is not None
    ]
    session = []
    for row in sorted(valid_rows, key=lambda r: (r["robot_id"], r["ts"], r["msg_id"])):
        if session and (
            row["robot_id"] != session[-1]["robot_id"]
            or row["ts"] - session[-1]["ts"] > 90_000
        ):
            yield session
            session = []
        needs_fill = session and row["run_id"] is None
        session.append({**row, "run_id": session[-1]["run_id"]} if needs_fill else row)
    yield session


def prealerts(rows: list[dict]) -> Iterator[dict]:
    limits = {
        "motor_temp": (55, 45, 1),
        "motor_current": (2.5, 2, 1),
        "battery_pct": (20, 30, -1),
    }
    for session in sessionize(rows):
        for channel, (hard_limit, soft_limit, sign) in limits.items():
            armed, crossing_times = True, []
            for row in session:
                if is_finite(row[channel]) and row[channel] * sign > soft_limit * sign:
                    crossing_times.append(row["ts"])
                count = sum(row["ts"] - ts <= 60_000 for ts in crossing_times)
                if armed and count >= 3:
                    yield {
                        name: row[name]
                        for name in ("msg_id", "ts", "robot_id", "run_id")
                    } | {
                        "channel": channel,
                        "current_value": row[channel],
                        "critical_threshold": float(hard_limit),
                        "lead_time_s": 60.0,
                        "n_crossings": count,
                    }
                armed = count == 0 or (armed and count < 3)


def corridor_distance(row: dict) -> float | None:
    goal_x = {"A": 0.0, "B": 100.0}.get(row.get("goal_node"))
    if goal_x is None or not (is_finite(row["x"]) and is_finite(row["y"])):
        return None
    nearest_node_x = 0.0 if row["x"] <= 50 else 100.0
    return abs(goal_x - (row["x"] if row["current_edge"] == "A-B" else nearest_node_x))


def livelocks(rows: list[dict], distances: dict[int, float | None]) -> Iterator[dict]:
    for session in sessionize(rows):
        baseline, stall = None, []
        for row in session:
            if distances[row["msg_id"]] is None:
                continue
            if baseline and baseline["goal_node"] == row["goal_node"]:
                if row["ts"] - baseline["ts"] < 10_000:
                    continue
                progress = distances[baseline["msg_id"]] - distances[row["msg_id"]]
                is_stalled = row["task_state"] == "moving" and progress < 0.5
                stall = (stall or [baseline]) + [row] if is_stalled else []
                if stall and stall[-2]["ts"] < stall[0]["ts"] + 60_000 <= row["ts"]:
                    stall_distances = [
                        distances[sample["msg_id"]] for sample in stall[1:]
                    ]
                    yield {
                        name: row[name] for name in ("msg_id", "robot_id", "run_id")
                    } | {
                        "window_start": datetime.fromtimestamp(
                            stall[0]["ts"] / 1000, UTC
                        ),
                        "window_end": datetime.fromtimestamp(row["ts"] / 1000, UTC),
                        "min_dist": min(stall_distances),
                        "max_dist": max(stall_distances),
                        "stall_duration_s": (row["ts"] - stall[0]["ts"]) / 1000,
                        "n_msgs": len(stall_distances),
                    }
            baseline = row


def repair_decisions(
    alerts: list[dict],
    actions: list[dict],
    runs: list[dict],
    is_eligible: Callable[[str, dict], bool] = lambda reserve_id, alert: True,
) -> Iterator[dict]:
    events = defaultdict(list)
    for action in actions:
        events[action["run_id"]].append(
            (action["action_ts"], 0, action["action_id"], action)
        )
    for alert in alerts:
        events[alert["run_id"]].append(
            (alert["received_ts"], 1, alert["msg_id"], alert)
        )

    for run in runs:
        goals = {
            task["robot_id"]: task["goal_sequence"]
            for task in reversed(run["tasks"] or [])
        }
        in_repair, unavailable = set(), set(goals)
        for _, is_alert, _, event in sorted(
            events[run["run_id"]], key=lambda event: event[:3]
        ):
            robot_id = event["robot_id"]
            if not is_alert:
                in_repair.discard(robot_id)
                unavailable |= (
                    {robot_id} if event["command"] == "decommission" else set()
                )
                continue
            is_repair = event["type"] == "previsione"
            is_freeze = event["type"] == "salute" and event["threshold_reasons"]
            if (
                not (is_repair or is_freeze)
                or not _is_real(robot_id)
                or robot_id in in_repair
            ):
                continue
            in_repair.add(robot_id)
            fleet = [entry["robot_id"] for entry in run["fleet"] or []]
            candidates = [
                r for r in fleet if _is_real(r) and r not in in_repair | unavailable
            ]
            candidates = [
                reserve_id
                for reserve_id in candidates
                if is_eligible(reserve_id, event)
            ]
            reserve_id = (
                candidates[0]
                if candidates and is_repair and robot_id in goals
                else None
            )
            unavailable.add(reserve_id)
            yield {
                **{
                    name: event[name]
                    for name in ("msg_id", "received_ts", "run_id", "robot_id")
                },
                "decision": "repair" if is_repair else "freeze",
                "target_node": run["repair_node"] if is_repair else None,
                "reserve_id": reserve_id,
                "reserve_goals": goals[robot_id] if reserve_id else None,
            }


def live_repair_decisions(
    rows: list[dict], actions: list[dict], runs: list[dict]
) -> list[dict]:
    def is_unhealthy(row: dict) -> bool:
        limits = {
            "motor_temp": (55, 1),
            "motor_current": (2.5, 1),
            "battery_pct": (20, -1),
        }
        return any(
            is_finite(row.get(name)) and row[name] * sign > limit * sign
            for name, (limit, sign) in limits.items()
        )

    on_time_rows = on_time(rows, 30_000)
    reports = defaultdict(list)
    event_ts = {row["msg_id"]: row["received_ts"] for row in rows}
    event_ts |= {row["msg_id"]: row["ts"] for row in on_time_rows}
    for row in rows:
        reports[row.get("robot_id")].append(
            (event_ts[row["msg_id"]], row["msg_id"], row)
        )

    def get_latest_report(robot_id: str, alert: dict) -> tuple:
        cutoff = alert["received_ts"], alert["msg_id"]
        return max(
            (r for r in reports[robot_id] if r[:2] < cutoff),
            default=(-math.inf, None, {}),
        )

    def is_eligible(robot_id: str, alert: dict) -> bool:
        reported_at, _, row = get_latest_report(robot_id, alert)
        return alert["received_ts"] - reported_at <= 15_000 and not is_unhealthy(row)

    freeze_fields = {"type": "salute", "threshold_reasons": ["some channel"]}
    alerts = [alert | {"type": "previsione"} for alert in prealerts(on_time_rows)]
    alerts += [row | freeze_fields for row in rows if is_unhealthy(row)]
    event_time_alerts = [
        alert | {"received_ts": event_ts[alert["msg_id"]]} for alert in alerts
    ]
    decisions = list(repair_decisions(event_time_alerts, actions, runs, is_eligible))
    for decision in decisions:
        reserve_id = decision["reserve_id"]
        decision["reserve_msg_id"] = (
            reserve_id and get_latest_report(reserve_id, decision)[1]
        )
        decision["event_ts"] = decision.pop("received_ts")
    return decisions


def _is_real(robot_id: str | None) -> bool:
    return bool(re.fullmatch("R[0-9]+", robot_id or ""))


def match_rows_to_requests(
    rows: list[dict], requests: list[dict], runs: list[dict]
) -> Iterator[tuple[dict, list[dict], list[tuple[dict, float]]]]:
    """Yield each request in order, its robot's prior rows, and in-window (row, seconds) pairs."""
    run_starts = {run["run_id"]: run["start_ts"] for run in runs}
    rows_by_run_robot = defaultdict(list)
    for row in rows:
        if (
            None not in (row.get("ts"), row.get("robot_id"))
            and row["run_id"] in run_starts
        ):
            rows_by_run_robot[row["run_id"], row["robot_id"]].append(row)
    for request in sorted(requests, key=lambda request: request["request_id"]):
        duration = 60 if request["duration_s"] is None else request["duration_s"]
        timed_rows = [
            (
                row,
                (row["ts"] - run_starts[row["run_id"]]) / 1000
                - (request["start_time_s"] or 0),
            )
            for row in rows_by_run_robot[request["run_id"], request["robot_id"]]
        ]
        window_rows = [
            (row, elapsed) for row, elapsed in timed_rows if 0 <= elapsed <= duration
        ]
        yield request, [row for row, elapsed in timed_rows if elapsed < 0], window_rows


def apply_faults(
    rows: list[dict], requests: list[dict], runs: list[dict]
) -> list[dict]:
    signatures = {
        "deriva_termica": ("motor_temp", lambda v, e: min(v + 0.15 * e, 85.0)),
        "spike_corrente": ("motor_current", lambda v, e: v + (4.5 - v) * min(1, e / 5)),
        "preavviso_intermittente": (
            "motor_current",
            lambda v, e: v + 0.7 * (e % 15 < 3),
        ),
        "batteria_collasso": ("battery_pct", lambda v, e: max(v - 3.5 * e / 60, 0.0)),
    }

    def get_readings(row: dict) -> dict:
        sensors = ("motor_temp", "motor_current", "battery_pct", "min_obstacle_dist")
        return {
            name: row[name] if is_finite(row.get(name)) else None for name in sensors
        }

    results = {
        r["msg_id"]: {"msg_id": r["msg_id"], **get_readings(r), "n_applied": 0}
        for r in rows
    }
    for request, prior_rows, window_rows in match_rows_to_requests(
        rows, requests, runs
    ):
        last_readings = get_readings(
            max(prior_rows, key=lambda row: (row["ts"], row["msg_id"]), default={})
        )
        for row, elapsed in window_rows:
            result = results[row["msg_id"]]
            if request["fault_type"] == "sensore_bloccato":
                result["min_obstacle_dist"] = last_readings["min_obstacle_dist"]
            elif request["fault_type"] in signatures:
                name, transform = signatures[request["fault_type"]]
                result[name] = (
                    None if result[name] is None else transform(result[name], elapsed)
                )
            else:
                continue
            result["n_applied"] += 1
    return list(results.values())
