"""Language model prompts for querying the history tables, and the default evaluation set."""

from aislewatch import schemas
from aislewatch.channels import CHANNEL_NAMES
from aislewatch.jobs.guarded_sql import MAX_RESULT_ROWS
from aislewatch.vocabulary import AlertType, FaultType, TaskState

ANSWER_SYSTEM_PROMPT = (
    "You explain query results to the operators of a warehouse robot fleet. Answer their question "
    "in a few sentences and in its language, using only the rows given. Say so if there are none, "
    f"or if there are {MAX_RESULT_ROWS}, at which results are cut off."
)

_TABLE_NOTES = {
    "telemetry": (
        "One row per robot message. ts is the robot's clock and received_ts the arrival. x, y and "
        "min_obstacle_dist are metres, motor_temp is Celsius, motor_current amperes. v_lin and "
        "v_ang are measured speeds, cmd_ the commanded ones. current_edge is the lane. goal_node "
        "is null without a goal."
    ),
    "anomalies": (
        "One row per alert; each type fills its own columns. Health: ts, the readings, "
        "threshold_reasons (channels past their limit) and if_anomaly (1 if the model objected). "
        "Livelock: stall_duration_s, min_dist, max_dist. Deadlock: current_edge and robots, with "
        "robot_id null. Both have window_start and window_end as ISO text. Pre-alert: channel, "
        "current_value, critical_threshold."
    ),
    "injected_faults": (
        "One row per fault that really happened, active from start_ts to end_ts. start_time_s and "
        "end_time_s are the plan, from the run's start. fault_id repeats from run to run."
    ),
    "predictions": (
        "One row per failure forecast, renewed about every 20 seconds. lead_time_s is the time "
        "left until the channel reaches critical_threshold."
    ),
}

_DIALECT_NOTES = (
    "ts and columns ending in _ts are epoch milliseconds; timestamp_millis() converts them.",
    "Columns ending in _s are seconds. Match robots across tables on run_id and robot_id.",
    "Readings may be null or NaN, and NaN counts as larger than any number: exclude it by isnan().",
    "Use array_contains() or explode() on arrays, and params.name for a fault's parameters.",
    f"Results are cut off after {MAX_RESULT_ROWS} rows, so aggregate or order them.",
)

FEW_SHOT_EXAMPLES = {
    "Which robots took part in the most deadlocks?": (
        "SELECT robot, count(*) AS deadlocks FROM anomalies LATERAL VIEW explode(robots) AS robot "
        "WHERE type = 'deadlock' GROUP BY robot ORDER BY deadlocks DESC, robot LIMIT 10"
    ),
    "When did each run send its last message?": (
        "SELECT run_id, timestamp_millis(max(ts)) AS last_message FROM telemetry "
        "GROUP BY run_id ORDER BY last_message DESC, run_id"
    ),
}

# Evaluation questions covering all four tables, mapped to their reference SQL.
DEFAULT_EVAL_SET = {
    "How many runs have sent telemetry?": "SELECT count(DISTINCT run_id) FROM telemetry",
    "How many messages arrived over 30 seconds after they were sent?": (
        "SELECT count(*) FROM telemetry WHERE ts < received_ts - 30000"
    ),
    "Which goal do the most messages name?": (
        "SELECT goal_node FROM telemetry WHERE goal_node IS NOT NULL "
        "GROUP BY goal_node ORDER BY count(*) DESC, goal_node LIMIT 1"
    ),
    "How many different robots have ever been blocked?": (
        "SELECT count(DISTINCT robot_id) FROM telemetry WHERE task_state = 'blocked'"
    ),
    "How many health alerts name more than one channel?": (
        "SELECT count(*) FROM anomalies WHERE type = 'salute' AND size(threshold_reasons) > 1"
    ),
    "How many pre-alerts were about the battery?": (
        "SELECT count(*) FROM anomalies WHERE type = 'previsione' AND channel = 'battery_pct'"
    ),
    "What is the largest number of robots in one deadlock?": (
        "SELECT max(size(robots)) FROM anomalies WHERE type = 'deadlock'"
    ),
    "How many faults were active for over a minute?": (
        "SELECT count(*) FROM injected_faults WHERE end_ts - start_ts > 60000"
    ),
    "What is the highest peak of any current spike, in amperes?": (
        "SELECT max(params.peak_a) FROM injected_faults WHERE NOT isnan(params.peak_a)"
    ),
    "How many runs had a fault but no alert?": (
        "SELECT count(DISTINCT run_id) FROM injected_faults ANTI JOIN anomalies USING (run_id)"
    ),
    "How many forecasts said that the limit was already passed?": (
        "SELECT count(*) FROM predictions WHERE lead_time_s < 0"
    ),
    "For each channel, from how many points are its forecasts made on average?": (
        "SELECT channel, avg(n_points) FROM predictions GROUP BY channel"
    ),
}


def build_sql_system_prompt() -> str:
    """Build the SQL generation system prompt from the table schemas and enum values."""
    table_descriptions = [
        f"- {name}{schemas.TABLE_SCHEMAS[name].simpleString().removeprefix('struct')}\n  {notes}"
        for name, notes in _TABLE_NOTES.items()
    ]
    enums_by_column = {
        "anomalies.type": AlertType,
        "fault_type": FaultType,
        "task_state": TaskState,
    }
    enum_descriptions = [
        f"- {column}: "
        + ", ".join(f"'{member}' ({member.name.lower()})" for member in enum_type)
        for column, enum_type in enums_by_column.items()
    ]
    return "\n".join(
        [
            "Write one Spark SQL query that answers a question about a warehouse robot fleet.",
            "Reply with the query alone. It must start with SELECT or WITH and change no data.",
            "Tables:",
            *table_descriptions,
            "Coded values:",
            *enum_descriptions,
            f"- channel, and the elements of threshold_reasons: {', '.join(CHANNEL_NAMES)}",
            *_DIALECT_NOTES,
            "Examples:",
            *(
                f"{question}\n{statement}"
                for question, statement in FEW_SHOT_EXAMPLES.items()
            ),
        ]
    )
