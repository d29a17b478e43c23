import json
import math
import random

import pytest
from pyspark.sql.types import DataType, StructType

from aislewatch import schemas
from aislewatch.functions.json_text import is_json, parse_json
from aislewatch.vocabulary import Topic
from tests.builders import HEALTHY_READING, T0, numbered, raw, read_rows

# Synthetic payloads covering transport corruption and sender errors.
INVALID_PAYLOADS = [
    None,
    "",
    "ping",
    "null",
    "17",
    '[{"ts": 1}]',
    '{"ts": 1, "x": 2',
    '{"ts": 1} and more',
    '{"ts": 1}{"ts": 2}',
    '{"ts": 1}}',
    '{"ts": 1,}',
    '{"ts":1,"robot_id":"R1"},"x":2',
    '{"ts":1},"x":{}',
    '{"ts":1},"complete":true} junk',
    '{"ts":1}],"complete":true} junk',
    '1,"a":2',
    json.dumps({**HEALTHY_READING, "ts": T0}) + ',"z":0',
    "{'ts': 1}",
    '{"ts": 1, "debug": {"a": tru}}',
]


def make_topic_messages_df(table, payloads, topic="telemetry"):
    rows = [
        {"received_ts": T0, "topic": topic, "payload": payload} for payload in payloads
    ]
    return table("topic_messages", numbered(rows))


def expected_decoded_value(value: object, data_type: DataType) -> object:
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            name: expected_decoded_value(value.get(name), data_type[name].dataType)
            for name in data_type.names
        }
    if data_type == schemas.STRING and value is not None:
        return value if isinstance(value, str) else json.dumps(value)
    if data_type == schemas.DOUBLE and type(value) in (int, float):
        return float(value)
    expected_type = {
        schemas.LONG: int,
        schemas.INT: int,
        schemas.STRING_ARRAY: list,
    }.get(data_type)
    return value if type(value) is expected_type else None


def read_payloads(data_dir: str, topic: Topic) -> list[dict]:
    rows = []
    for message in read_rows(data_dir, "topic_messages"):
        if message["topic"] == topic:
            try:
                value = json.loads(message["payload"] or "")
            except ValueError:
                value = None
            fields = expected_decoded_value(
                value if type(value) is dict else {}, schemas.PAYLOAD_SCHEMAS[topic]
            )
            rows.append(
                {name: message[name] for name in schemas.ARRIVAL_SCHEMA.names} | fields
            )
    return rows


def test_json_validation_matches_stdlib_on_fuzzed_payloads(table):
    rng, payloads = random.Random(8), set()
    seed_payloads = [
        '{"ts":1,"a":{"b":[1,"}"]}}',
        '{"ts": 1}',
        '[1,{"a":null}]',
        '"text"',
        "-1.5e3",
    ]
    insertions = [
        *'{}[],:" \\1',
        ',"k":2',
        ',"complete":true}',
        ',"body":{}',
        "],",
        "true",
    ]
    while len(payloads) < 4_000:
        text = rng.choice(seed_payloads)
        for _ in range(rng.randrange(4)):
            offset = rng.choice([len(text), rng.randint(0, len(text))])
            text = (
                text[:offset]
                + rng.choice(["", *insertions])
                + text[offset + rng.randrange(2) :]
            )
        payloads.add(text)

    def validate_with_stdlib(text: str) -> tuple[bool, bool]:
        try:
            return True, isinstance(json.loads(text), dict)
        except ValueError:
            return False, False

    is_object = parse_json("payload", schemas.TELEMETRY).isNotNull()
    results = (
        make_topic_messages_df(table, payloads)
        .select("payload", is_json("payload"), is_object)
        .collect()
    )
    assert [
        row for row in results if row[1:] != validate_with_stdlib(row.payload)
    ] == []
