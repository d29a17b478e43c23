"""Explicit schemas for fleet messages and tables. Schemas are never inferred from payloads."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from aislewatch.vocabulary import Topic

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `bases`, followed by `fields` as nullable fields."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


ARRIVAL_SCHEMA = record(msg_id=LONG, received_ts=LONG)
RAW_MESSAGE_SCHEMA = record(
    ARRIVAL_SCHEMA, topic=STRING, msg_key=STRING, payload=STRING
)

_HEADER_SCHEMA = record(ts=LONG, robot_id=STRING, run_id=STRING)
_MOTION_SCHEMA = record(x=DOUBLE, y=DOUBLE, theta=DOUBLE, v_lin=DOUBLE, v_ang=DOUBLE)
_COMMANDED_MOTION_SCHEMA = record(cmd_v_lin=DOUBLE, cmd_v_ang=DOUBLE)
_SENSORS_SCHEMA = record(
    battery_pct=DOUBLE,
    motor_current=DOUBLE,
    motor_temp=DOUBLE,
    min_obstacle_dist=DOUBLE,
)
_ACTIVITY_SCHEMA = record(task_state=STRING, current_edge=STRING, goal_node=STRING)

TELEMETRY = record(
    _HEADER_SCHEMA,
    _MOTION_SCHEMA,
    _COMMANDED_MOTION_SCHEMA,
    _SENSORS_SCHEMA,
    _ACTIVITY_SCHEMA,
)
FLEET_STATE = record(
    _HEADER_SCHEMA,
    _MOTION_SCHEMA,
    _SENSORS_SCHEMA,
    _ACTIVITY_SCHEMA,
    health_anomaly=BOOLEAN,
)

# One wide schema for all four alert types; each type populates only its own fields.
ALERT_SCHEMA = record(
    record(type=STRING),
    _HEADER_SCHEMA,
    record(threshold_reasons=STRING_ARRAY, if_anomaly=INT),
    record(motor_temp=DOUBLE, motor_current=DOUBLE, battery_pct=DOUBLE),
    record(window_start=STRING, window_end=STRING),
    record(
        min_dist=DOUBLE,
        max_dist=DOUBLE,
        stall_duration_s=DOUBLE,
        n_msgs=LONG,
        n_moving=LONG,
    ),
    record(current_edge=STRING, robots=STRING_ARRAY),
    record(channel=STRING, current_value=DOUBLE, critical_threshold=DOUBLE),
    record(lead_time_s=DOUBLE, n_crossings=INT),
)

# One line per fault type: temperature ramp, current spike, battery drain, frozen sensor, bursts.
FAULT_PARAMS_SCHEMA = record(
    record(ramp_rate_c_per_s=DOUBLE, plateau_temp_c=DOUBLE, ramp_duration_s=DOUBLE),
    record(peak_a=DOUBLE, rise_time_s=DOUBLE, hold_duration_s=DOUBLE),
    record(drain_rate_multiplier=DOUBLE, trigger_pct=DOUBLE),
    record(frozen_channel=STRING, freeze_duration_s=DOUBLE),
    record(
        channel=STRING,
        burst_delta=DOUBLE,
        burst_duration_s=DOUBLE,
        burst_interval_s=DOUBLE,
    ),
)
FAULT_PLAN_SCHEMA = record(
    fault_type=STRING,
    start_time_s=DOUBLE,
    end_time_s=DOUBLE,
    params=FAULT_PARAMS_SCHEMA,
)
FAULT_SCHEMA = record(
    record(fault_id=STRING, robot_id=STRING, run_id=STRING),
    FAULT_PLAN_SCHEMA,
    start_ts=LONG,
    end_ts=LONG,
)
FAULT_REQUEST_SCHEMA = record(
    record(request_id=LONG, run_id=STRING, robot_id=STRING),
    record(fault_type=STRING, start_time_s=DOUBLE, duration_s=DOUBLE),
)

PAYLOAD_SCHEMAS = {
    Topic.TELEMETRY: TELEMETRY,
    Topic.ANOMALIES: ALERT_SCHEMA,
    Topic.INJECTED_FAULTS: FAULT_SCHEMA,
    Topic.FLEET_STATE: FLEET_STATE,
}

FLEET_ENTRY_SCHEMA = record(robot_id=STRING, model=STRING, start_node=STRING)
TASK_SCHEMA = record(robot_id=STRING, start_time_s=DOUBLE, goal_sequence=STRING_ARRAY)

TABLE_SCHEMAS = {
    "telemetry": record(ARRIVAL_SCHEMA, TELEMETRY),
    "anomalies": record(ARRIVAL_SCHEMA, ALERT_SCHEMA),
    "injected_faults": FAULT_SCHEMA,
    "topic_messages": RAW_MESSAGE_SCHEMA,
    "predictions": record(
        robot_id=STRING,
        run_id=STRING,
        channel=STRING,
        predicted_at_ts=LONG,
        current_value=DOUBLE,
        slope_per_min=DOUBLE,
        critical_threshold=DOUBLE,
        predicted_crossing_ts=LONG,
        lead_time_s=DOUBLE,
        model=STRING,
        n_points=LONG,
    ),
    "graph_nodes": record(
        node_id=STRING, x=DOUBLE, y=DOUBLE, kind=STRING, list_pos=INT
    ),
    "graph_edges": record(
        edge_id=STRING,
        from_node=STRING,
        to_node=STRING,
        capacity=INT,
        length_m=DOUBLE,
        list_pos=INT,
    ),
    "experiments": record(
        run_id=STRING,
        run_kind=STRING,
        start_ts=LONG,
        duration_s=DOUBLE,
        num_robots=INT,
        hz=DOUBLE,
        repair_node=STRING,
        reserve_node=STRING,
        fleet=ArrayType(FLEET_ENTRY_SCHEMA),
        tasks=ArrayType(TASK_SCHEMA),
    ),
    "fault_requests": FAULT_REQUEST_SCHEMA,
    "custom_fault_requests": record(FAULT_REQUEST_SCHEMA, params=FAULT_PARAMS_SCHEMA),
    "operator_actions": record(
        action_id=LONG, action_ts=LONG, run_id=STRING, robot_id=STRING, command=STRING
    ),
    "question_log": record(
        ask_id=LONG,
        eval_id=STRING,
        asked_at=TIMESTAMP,
        question=STRING,
        reply=STRING,
        attempts=INT,
        error_text=STRING,
        expected_rows=STRING,
        returned_rows=STRING,
    ),
    "question_dialogs": record(
        record(ask_id=LONG, eval_id=STRING, asked_at=TIMESTAMP),
        record(question=STRING, reference_sql=STRING, replies=STRING_ARRAY),
    ),
    "config_files": record(file_id=LONG, kind=STRING, saved_at=TIMESTAMP, body=STRING),
}
