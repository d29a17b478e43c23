import random

from aislewatch.operators.repair import repair_decisions
from aislewatch.plans.fleet import live_repair_loop, repair_control_loop
from aislewatch.session import overridden
from tests import brute_force
from tests.builders import at, read_rows
from tests.comparison import assert_same_rows

TABLES = ("anomalies", "operator_actions", "experiments")


def test_commands_from_stored_alerts_match_sequential_replay(spark, data_dir):
    expected = brute_force.repair_decisions(
        *[read_rows(data_dir, name) for name in TABLES]
    )
    assert_same_rows(repair_control_loop(spark, data_dir), expected)


def test_live_commands_from_stored_telemetry_match_sequential_replay(spark, data_dir):
    tables = [read_rows(data_dir, name) for name in ("telemetry", *TABLES[1:])]
    assert_same_rows(
        live_repair_loop(spark, data_dir), brute_force.live_repair_decisions(*tables)
    )


def test_commands_under_contention_match_sequential_replay(spark, table):
    """Use few robots and distinct timestamps to exhaust reserves and force timestamp ties."""
    rng = random.Random(3)
    robot_ids = [*[f"R{i}" for i in range(9)], "SIM1", "R1\n", None]
    runs = [
        {
            "run_id": str(run_id),
            "repair_node": rng.choice(["shop", None]),
            "fleet": [
                {"robot_id": robot_id} for robot_id in rng.choices(robot_ids, k=14)
            ],
            "tasks": [
                {
                    "robot_id": robot_id,
                    "goal_sequence": rng.choice([None, [], [str(task_idx)]]),
                }
                for task_idx, robot_id in enumerate(rng.choices(robot_ids, k=6))
            ],
        }
        for run_id in range(40)
    ]

    def generate_robot_key() -> dict:
        return {
            "run_id": rng.choice([None, *map(str, range(42))]),
            "robot_id": rng.choice(robot_ids),
        }

    alerts = [
        {
            **generate_robot_key(),
            "msg_id": msg_id,
            "received_ts": at(20 * rng.randrange(20)),
            "type": rng.choice(["previsione", "previsione", "salute", "livelock"]),
            "threshold_reasons": rng.choice([None, [], ["motor_temp"]]),
        }
        for msg_id in range(1_500)
    ]
    actions = [
        {
            **generate_robot_key(),
            "action_id": action_id,
            "action_ts": at(20 * rng.randrange(20)),
            "command": rng.choice(["return_to_service"] * 5 + ["decommission"]),
        }
        for action_id in range(1_200)
    ]
    expected = list(brute_force.repair_decisions(alerts, actions, runs))
    assert sum(row["reserve_id"] is not None for row in expected) > 50
    input_dfs = map(table, TABLES, (alerts, actions, runs))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(repair_decisions(*input_dfs), expected)
