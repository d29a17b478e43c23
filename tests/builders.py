"""Synthetic test data builders, from single messages to full edge-case telemetry histories."""

import json
import math
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aislewatch import schemas

# Epoch milliseconds, aligned to an hour boundary.
T0 = 1_800_000_000_000

NODES = [
    {"node_id": "A", "x": 0.0, "y": 0.0, "kind": "charging", "list_pos": 0},
    {"node_id": "B", "x": 100.0, "y": 0.0, "kind": "dock", "list_pos": 1},
]
EDGES = [
    {
        "edge_id": "A-B",
        "from_node": "A",
        "to_node": "B",
        "length_m": 100.0,
        "list_pos": 0,
    }
]

HEALTHY_READING = {
    "robot_id": "R1",
    "run_id": "run",
    "x": 50.0,
    "y": 0.0,
    "theta": 0.0,
    "v_lin": 0.2,
    "v_ang": 0.0,
    "cmd_v_lin": 0.2,
    "cmd_v_ang": 0.0,
    "battery_pct": 60.0,
    "motor_current": 1.5,
    "motor_temp": 35.0,
    "min_obstacle_dist": 3.4,
    "task_state": "moving",
    "current_edge": "A-B",
    "goal_node": "B",
}


def at(seconds: float) -> int:
    return T0 + round(seconds * 1000)


def reading(seconds: float, **fields) -> dict:
    """Build a healthy reading with no arrival delay. `fields` override the defaults."""
    return {**HEALTHY_READING, "ts": at(seconds), "received_ts": at(seconds), **fields}


def numbered(rows: Iterable[dict], key: str = "msg_id") -> list[dict]:
    return [{key: index, **row} for index, row in enumerate(rows)]


def raw(topic: str, fields: dict) -> dict:
    """Serialize `fields` as a raw message on `topic` with a JSON payload."""
    payload = {
        name: value
        for name, value in fields.items()
        if name not in schemas.ARRIVAL_SCHEMA.names
    }
    envelope = {
        name: fields[name] for name in schemas.ARRIVAL_SCHEMA.names if name in fields
    }
    return {
        "received_ts": T0,
        **envelope,
        "topic": topic,
        "payload": json.dumps(payload),
    }


def generate_edge_case_telemetry(
    seed: int, n_robots: int = 6, n_rows: int = 900
) -> list[dict]:
    """Generate messages, in arrival order, that cover every detector boundary condition.

    Time and position steps hit the thresholds exactly. The data includes same-millisecond bursts,
    gaps, flapping goals, missing fields, duplicates, late rows and clock skew.
    """
    rng = random.Random(seed)
    rows = [{"received_ts": T0}]
    for robot_id in [None, "", *[f"R{index}" for index in range(n_robots)]]:
        rows += _generate_robot_telemetry(rng, robot_id, n_rows)
    return numbered(sorted(rows, key=lambda row: row["received_ts"]))


def _generate_robot_telemetry(
    rng: random.Random, robot_id: str | None, n_rows: int
) -> Iterable[dict]:
    state = {**HEALTHY_READING, "robot_id": robot_id, "ts": T0}
    for index in range(n_rows):
        if index % 60 == 0:
            steps_ms = rng.choice(
                [(0, 1, 250), (1000, 5000), (999, 2500), (5000, 10_000, 20_000)]
            )
            speed = rng.choice([0, 0, 0.03125, 0.25])
            flap_prob = rng.choice([0, 0, 0.03, 0.5])
            anomaly_prob = rng.choice([0, 0.05, 0.3, 0.9])
            temp_slope = rng.choice([0, 0.0431, -0.0517])
            state["run_id"] = rng.choice([None, "run", "run", "other run"])
        gap_ms = rng.choice([60_000, 60_001, 90_000, 90_001, 300_000, 305_000])
        step_ms = gap_ms if rng.random() < 0.015 else rng.choice(steps_ms)
        state["ts"] += step_ms
        state["x"] = (state["x"] + speed * rng.choice([1, 2, -1])) % 100
        state["motor_temp"] = min(
            max(state["motor_temp"] + temp_slope * step_ms / 1000, 30), 95
        )
        if rng.random() < flap_prob:
            state["goal_node"] = rng.choice("AB")
        row = {
            **state,
            "received_ts": state["ts"] + rng.choice([0, 0, 7, 900, 4000, 19_000]),
            "motor_temp": state["motor_temp"] + rng.gauss(0, 0.3),
            "motor_current": (
                rng.choice([2.0, 2.1, 2.6]) if rng.random() < anomaly_prob else 1.5
            ),
            "battery_pct": 29.0 if rng.random() < anomaly_prob / 2 else 60.0,
            "v_lin": rng.choice([0.0, 0.0, 0.02, speed]),
        }
        if rng.random() < 0.1:
            row.update([rng.choice(_EDGE_CASE_VALUES)])
        if rng.random() < 0.03 and row["ts"]:
            row["received_ts"] = row["ts"] + rng.choice(
                [20_000, 20_001, 30_000, 30_001, -500_000]
            )
        yield from [row] * (2 if rng.random() < 0.02 else 1)


_EDGE_CASE_VALUES = [
    ("ts", None),
    ("run_id", None),
    ("x", math.nan),
    ("x", 0.25),
    ("y", None),
    ("goal_node", None),
    ("goal_node", "nowhere"),
    ("current_edge", None),
    ("task_state", "blocked"),
    ("task_state", "blocked"),
    ("task_state", None),
    ("motor_temp", math.nan),
    ("motor_temp", None),
    ("motor_current", math.inf),
    ("battery_pct", -math.inf),
    ("v_lin", math.nan),
]


def write_rows(
    path: Path, name: str, rows: list[dict], without: tuple[str, ...] = ()
) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLE_SCHEMAS[name]))
    pq.write_table(table.drop_columns(without), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every declared table to `data_dir`, leaving those not in `tables` empty."""
    for name in schemas.TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
