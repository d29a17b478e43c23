import itertools
import math
import random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from aislewatch.functions.geometry import (
    distance_to_point,
    distance_to_segment,
    with_bearing,
)
from aislewatch.primitives import nearest, quantiles, shortest_paths, staging
from aislewatch.primitives.asof import look_ahead, look_back
from aislewatch.primitives.intervals import with_covering_intervals
from aislewatch.primitives.ranking import with_row_number
from aislewatch.primitives.spacing import BLOCK_COLUMN, BLOCK_MS, downsample_by_min_gap
from aislewatch.primitives.timeline import Timeline
from aislewatch.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, record
from aislewatch.session import overridden, create_local_df
from tests.comparison import assert_same_rows, get_query_plan, collect_rows

EVENT_SCHEMA = record(id=LONG, key=STRING, ts=LONG, value=LONG)


def random_events(seed: int, n: int, keys=("hot", "hot", "a", "b", None)) -> list[dict]:
    """Generate events at multiples of 7.5 s around zero to cover ties and time slice boundaries."""
    rng = random.Random(seed)
    return [
        {
            "id": event_id,
            "key": rng.choice(keys),
            "ts": rng.randrange(-200, 200) * 7_500,
            "value": rng.choice([None, rng.randrange(1000)]),
        }
        for event_id in range(n)
    ]


def test_running_aggregates_match_sequential_scan_per_key(spark):
    events = random_events(1, 600)
    expected = []
    for event in events:
        window_values = [
            other["value"]
            for other in events
            if other["key"] == event["key"]
            and (other["ts"], other["id"]) <= (event["ts"], event["id"])
            and other["value"] is not None
        ]
        total = sum(window_values) if window_values else None
        expected.append(
            {**event, "total": total, "peak": max(window_values, default=None)}
        )
    timeline = Timeline(["key"], "ts", ["id"])
    events_df = create_local_df(spark, events, EVENT_SCHEMA)
    result_df = timeline.running(
        events_df, total=(F.sum, "value"), peak=(F.max, "value")
    )
    assert_same_rows(result_df, expected)


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(40_000).select(
        lit("hot").alias("key"), (col("id") * 300).alias("ts")
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts_df = Timeline(["key"], "ts").running(df, n=(F.sum, lit(1)))
        partition_stats = (
            counts_df.groupBy(spark_partition_id())
            .agg(count("n"), F.max("n"))
            .collect()
        )
    assert max(size for _, size, _ in partition_stats) < 40_000 / 4
    assert max(max_count for _, _, max_count in partition_stats) == 40_000


@pytest.mark.parametrize(
    "join, sign, pick, aggregate",
    [(look_back, 1, max, F.max), (look_ahead, -1, min, F.min)],
)
def test_asof_joins_include_exact_timestamp_matches(spark, join, sign, pick, aggregate):
    probes = random_events(2, 150)
    facts = random_events(3, 300)
    expected = []
    for probe in probes:
        timestamps = [fact["ts"] for fact in facts if fact["key"] == probe["key"]]
        candidates = [ts for ts in timestamps if sign * ts <= sign * probe["ts"]]
        expected.append({**probe, "found": pick(candidates, default=None)})
    null_ts_fact = {"key": "hot", "ts": None}
    result_df = join(
        create_local_df(spark, probes, EVENT_SCHEMA),
        create_local_df(spark, [*facts, null_ts_fact], EVENT_SCHEMA),
        ["key"],
        probe_time="ts",
        fact_time="ts",
        found=(aggregate, "ts"),
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_are_consecutive_across_range_partitions(spark, keys):
    events = random_events(4, 400)
    counters, expected = {}, []
    for event in sorted(events, key=lambda event: (-event["ts"], event["id"])):
        counter = counters.setdefault(
            event["key"] if keys else "all", itertools.count(1)
        )
        expected.append({**event, "number": next(counter)})
    events_df = create_local_df(spark, events, EVENT_SCHEMA)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            with_row_number(events_df, "number", [desc("ts"), "id"], keys), expected
        )


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_interval_join_handles_any_interval_length(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_limit)
    lengths = itertools.cycle([0, -7_500, 7_500, 60_000, 900_000, 10**7])
    intervals = [
        {
            "key": e["key"],
            "id": e["id"],
            "start_ts": e["ts"],
            "end_ts": e["ts"] + next(lengths),
        }
        for e in random_events(5, 30)
    ] + [
        {"key": "b", "id": 30, "start_ts": -(2**63), "end_ts": 2**63 - 1},
        {"key": "a", "id": 31, "start_ts": None, "end_ts": 10**9},
    ]
    events = [*random_events(6, 300), {"id": 300, "key": "b", "ts": None}]

    def contains_event(interval: dict, event: dict) -> bool:
        non_null = None not in (interval["start_ts"], event["ts"], event["key"])
        same_key = interval["key"] == event["key"]
        return (
            non_null
            and same_key
            and interval["start_ts"] <= event["ts"] <= interval["end_ts"]
        )

    expected = [
        {
            "id": event["id"],
            "ids": [
                interval["id"]
                for interval in intervals
                if contains_event(interval, event)
            ],
        }
        for event in events
    ]
    events_df = create_local_df(spark, events, EVENT_SCHEMA)
    intervals_df = create_local_df(
        spark, intervals, record(key=STRING, id=LONG, start_ts=LONG, end_ts=LONG)
    )
    joined_df = with_covering_intervals(events_df, intervals_df, ["key"]).select(
        "id", col("covering.id").alias("ids")
    )
    assert_same_rows(joined_df, expected)
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == bool(broadcast_limit)

    merged_df = with_covering_intervals(
        events_df, intervals_df.drop("id"), ["key"], merge=True
    ).filter("size(covering) > 0")
    assert_same_rows(
        merged_df.select("id"), [{"id": row["id"]} for row in expected if row["ids"]]
    )


def test_overlapping_intervals_are_merged(spark):
    intervals_df = spark.range(5_000).selectExpr(
        "'hot' AS key", "id AS start_ts", "id + 9000 AS end_ts"
    )
    events_df = create_local_df(spark, [{"key": "hot", "ts": 6_000}], EVENT_SCHEMA)
    (row,) = collect_rows(
        with_covering_intervals(events_df, intervals_df, ["key"], merge=True)
    )
    assert row["covering"] == [{"start_ts": 0, "end_ts": 13_999}]


@pytest.mark.parametrize(
    "gap, forced_share", [(200, 0), (10_000, 0.02), (BLOCK_MS, 0.001)]
)
def test_downsampling_matches_sequential_scan(spark, gap, forced_share):
    rng = random.Random(gap)
    rows, expected = [], []
    deltas_by_key = {
        "steady": [170],
        "bursty": [1, 1, 199, 200, 4_000],
        "rare": [99_000],
    }
    for key, deltas in deltas_by_key.items():
        next_allowed_ts = -math.inf
        for ts in itertools.accumulate(rng.choices(deltas, k=6_000), initial=-BLOCK_MS):
            rows.append({"key": key, "ts": ts, "urgent": rng.random() < forced_share})
            if ts >= next_allowed_ts or rows[-1]["urgent"]:
                expected.append(rows[-1])
                next_allowed_ts = ts + gap
    rng.shuffle(rows)
    df = create_local_df(spark, rows, record(key=STRING, ts=LONG, urgent=BOOLEAN))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(
            downsample_by_min_gap(df, ["key"], "ts", gap, col("urgent")).drop(
                BLOCK_COLUMN
            ),
            expected,
        )


@pytest.mark.parametrize("sortable", [1_000_000, 3])
@pytest.mark.parametrize("broadcast_rows", [staging.MAX_BROADCAST_ROWS, 2])
def test_quantiles_are_exact(spark, monkeypatch, sortable, broadcast_rows):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", sortable)
    monkeypatch.setattr(quantiles, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.normal(0, 1e6, 999),
        "narrow": 35 + rng.uniform(0, 1e-6, 5_000),
        "tied": np.append(np.full(900, 2.5), rng.normal(2.5, 0.001, 100)),
        "single": np.array([-0.0]),
        "pair": np.array([-1e300, 1e300]),
    }
    probabilities = {
        "lowest": 0.0,
        "low": 0.005,
        "median": 0.5,
        "high": 0.995,
        "highest": 1.0,
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    df = create_local_df(spark, rows, record(key=STRING, value=DOUBLE))
    for row in collect_rows(quantiles.exact_quantiles(df, ["key"], probabilities)):
        values = groups.pop(row["key"])
        assert row["n_values"] == len(values)
        for name, p in probabilities.items():
            assert row[name] == pytest.approx(np.quantile(values, p), rel=1e-13)
    assert not groups


@pytest.mark.parametrize(
    "as_segments, per_shard", [(False, 1_000), (True, 1_000), (True, 40)]
)
def test_nearest_neighbor_matches_brute_force(
    spark, monkeypatch, as_segments, per_shard
):
    monkeypatch.setattr(nearest, "FEATURES_PER_SHARD", per_shard)
    rng = np.random.default_rng(1)
    # Integer coordinates produce many equidistant or overlapping features.
    starts = (
        np.vstack([rng.integers(0, 12, (50, 2)), rng.integers(300, 320, (20, 2))]) * 1.0
    )
    extents = rng.integers(-3, 4, starts.shape) * float(as_segments)
    priorities = rng.permutation(len(starts))
    points = np.vstack(
        [
            rng.integers(-8, 40, (300, 2)) / 2,
            rng.uniform(-50, 400, (300, 2)),
            [[9e3, -7e3]],
        ]
    )

    expected = [
        {"n": -1, "id": None, "distance": None},
        {"n": -2, "id": None, "distance": None},
    ]
    for point_id, point in enumerate(points):
        projections = ((point - starts) * extents).sum(1) / np.maximum(
            (extents**2).sum(1), 1e-300
        )
        distances = np.hypot(
            *(point - starts - projections.clip(0, 1)[:, None] * extents).T
        )
        nearest_idx = min(
            np.flatnonzero(distances <= distances.min() + 1e-9), key=priorities.take
        )
        expected.append(
            {"n": point_id, "id": str(nearest_idx), "distance": distances[nearest_idx]}
        )

    schema = record(id=STRING, priority=INT, x=DOUBLE, y=DOUBLE, dx=DOUBLE, dy=DOUBLE)
    feature_rows = zip(map(str, range(len(starts))), priorities, *starts.T, *extents.T)
    features_df = create_local_df(
        spark, [dict(zip(schema.names, row)) for row in feature_rows], schema
    )
    segments_df = features_df.select(inline(array(with_bearing(struct(schema.names)))))
    index = (
        nearest.NearestIndex(segments_df, distance_to_segment)
        if as_segments
        else nearest.NearestIndex(features_df.drop("dx", "dy"), distance_to_point)
    )
    rows = [{"n": point_id, "x": x, "y": y} for point_id, (x, y) in enumerate(points)]
    rows += [{"n": -1, "x": math.nan, "y": 0.0}, {"n": -2, "x": 1.0}]
    result_df = index.with_nearest(
        create_local_df(spark, rows, record(n=LONG, x=DOUBLE, y=DOUBLE))
    )
    assert_same_rows(result_df.select("n", "nearest.id", "nearest.distance"), expected)


def test_shortest_paths_match_brute_force(spark):
    rng = random.Random(7)
    distances = np.where(np.eye(14), 0, np.inf)
    edges = []
    for a, b, length in (
        (*rng.choices(range(12), k=2), rng.randrange(9) / 2) for _ in range(18)
    ):
        distances[a, b] = distances[b, a] = min(distances[a, b], length)
        for src, dst in ((a, b), (b, a)):
            edges.append(
                {"node_id": str(src), "neighbor_id": str(dst), "length_m": length}
            )
    for _ in range(4):
        distances = (distances[:, :, None] + distances[None]).min(axis=1)
    expected = [
        {"from_node": str(a), "to_node": str(b), "distance_m": distances[a, b]}
        for a, b in np.argwhere(np.isfinite(distances))
    ]
    nodes_df = spark.range(14).select(col("id").cast("string").alias("node_id"))
    edges_df = create_local_df(
        spark, edges, record(node_id=STRING, neighbor_id=STRING, length_m=DOUBLE)
    )
    assert_same_rows(shortest_paths.shortest_distances(nodes_df, edges_df), expected)


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        staging.shared_folder(session)

    session.conf.get.return_value = "hdfs://shared/checkpoints/"
    assert staging.scratch_folder(session, "job").startswith(
        "hdfs://shared/checkpoints/job-"
    )
