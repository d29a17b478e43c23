"""Stored JSON config files: thresholds, warehouse graphs and experiment definitions.

Configs are loaded as a table with one JSON `body` per row. They are edited by hand, so any field may
be missing or have the wrong type. A body that isn't a valid JSON object is treated as having no keys.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    forall,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from aislewatch import schemas
from aislewatch.channels import CHANNELS, DEFAULT_LIMITS, Limits
from aislewatch.functions.columns import is_true
from aislewatch.functions.json_text import parse_json
from aislewatch.functions.numeric import finite
from aislewatch.schemas import DOUBLE, INT, STRING, STRING_ARRAY, record
from aislewatch.sources.storage import Storage
from aislewatch.sources.tables import read_table, table_path


class ConfigKind(StrEnum):
    THRESHOLDS = "thresholds"
    GRAPH = "graph"
    EXPERIMENT = "experiment"


_THRESHOLDS_SCHEMA = record(**{channel.limit_key: DOUBLE for channel in CHANNELS})
_NODE_SCHEMA = record(id=STRING, x=DOUBLE, y=DOUBLE, kind=STRING)
_EDGE_SCHEMA = record(
    id=STRING, **{"from": STRING, "to": STRING}, capacity=INT, length=DOUBLE
)
_SCHEDULED_FAULT_SCHEMA = record(
    record(fault_id=STRING, robot_id=STRING), schemas.FAULT_PLAN_SCHEMA
)
_NOMINAL_BEHAVIOUR_SCHEMA = record(
    health_channels_nominal=record(
        motor_temp=record(nominal_c=DOUBLE, noise_std_c=DOUBLE),
        motor_current=record(nominal_a=DOUBLE, noise_std_a=DOUBLE),
    )
)


def read_config_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's `config_files` table, falling back to its JSON files.

    A JSON file's kind is inferred from its name, e.g. `hall_graph.json` is a graph.
    """
    if Storage(spark).exists(table_path(spark, folder, "config_files")):
        return read_table(spark, folder, "config_files")
    return read_documents(spark, folder)


def read_documents(
    spark: SparkSession, path: str, kind: ConfigKind | None = None
) -> DataFrame:
    """Read a JSON file, or a directory of JSON files, into the `config_files` table schema."""
    file_name = col("_metadata.file_name")
    file_kind = (
        lit(kind) if kind else regexp_extract(file_name, "|".join(ConfigKind), 0)
    )
    pattern = "*" if Storage(spark).is_file(path) else "*.json"
    return spark.read.text(path, wholetext=True, pathGlobFilter=pattern).select(
        xxhash64(file_name).alias("file_id"),
        file_kind.alias("kind"),
        col("_metadata.file_modification_time").alias("saved_at"),
        col("value").alias("body"),
    )


def get_latest_file(files: DataFrame, kind: ConfigKind) -> DataFrame:
    return (
        _filter_by_kind(files, kind).orderBy(desc("saved_at"), desc("file_id")).limit(1)
    )


def effective_thresholds(files: DataFrame) -> DataFrame:
    """Return the limits set by each thresholds file. The latest is active, even if malformed."""
    latest_file_id = (
        get_latest_file(files, ConfigKind.THRESHOLDS).select("file_id").scalar()
    )
    limits_df = _parse_thresholds(_filter_by_kind(files, ConfigKind.THRESHOLDS))
    return limits_df.withColumn("in_force", col("file_id") == latest_file_id)


def get_active_limits(files: DataFrame) -> Limits:
    """Return the hard limits from the latest thresholds file, or the defaults if there is none."""
    thresholds_row = _parse_thresholds(
        get_latest_file(files, ConfigKind.THRESHOLDS)
    ).first()
    if thresholds_row is None:
        return DEFAULT_LIMITS
    return {channel.name: thresholds_row[channel.limit_key] for channel in CHANNELS}


def nominal_settings(files: DataFrame) -> dict[str, float]:
    """Return nominal means and standard deviations from the latest parseable experiment file."""
    parsed_df = files.withColumn(
        "document", parse_json("body", _NOMINAL_BEHAVIOUR_SCHEMA)
    ).filter(col("document").isNotNull())
    nominal_row = (
        get_latest_file(parsed_df, ConfigKind.EXPERIMENT)
        .select("document.health_channels_nominal.*")
        .select(
            finite("motor_temp.nominal_c").alias("temp_mean"),
            finite("motor_temp.noise_std_c").alias("temp_deviation"),
            finite("motor_current.nominal_a").alias("current_mean"),
            finite("motor_current.noise_std_a").alias("current_deviation"),
        )
        .first()
    )
    settings = {} if nominal_row is None else nominal_row.asDict()
    return {name: value for name, value in settings.items() if value is not None}


def graph_nodes(files: DataFrame) -> DataFrame:
    """Return each graph file's nodes, deduplicated by id, keeping the last occurrence."""
    return (
        _explode_entries(files, ConfigKind.GRAPH, "nodes", _NODE_SCHEMA)
        .filter(col("id").isNotNull())
        .groupBy("file_id", col("id").alias("node_id"))
        .agg(max_by(struct("x", "y", "kind", "list_pos"), "list_pos").alias("node"))
        .select("file_id", "node_id", "node.*")
    )


def graph_edges(files: DataFrame) -> DataFrame:
    """Return each graph file's edges with their endpoint coordinates and a `usable` flag."""
    edges_df = _explode_entries(
        files, ConfigKind.GRAPH, "edges", _EDGE_SCHEMA
    ).withColumnsRenamed(
        {"id": "edge_id", "from": "from_node", "to": "to_node", "length": "length_m"}
    )
    nodes_df = graph_nodes(files).select("file_id", "node_id", "x", "y")
    joined_df = edges_df
    for endpoint in ("from", "to"):
        endpoints_df = nodes_df.toDF(
            "file_id", f"{endpoint}_node", f"{endpoint}_x", f"{endpoint}_y"
        )
        joined_df = joined_df.join(
            endpoints_df, ["file_id", f"{endpoint}_node"], "left"
        )
    coordinate_cols = ["from_x", "from_y", "to_x", "to_y"]
    is_usable = is_true(col("length_m") >= 0) & forall(
        array(*coordinate_cols), isnotnull
    )
    return joined_df.select(
        *edges_df.columns, *coordinate_cols, is_usable.alias("usable")
    )


def experiment_fleets(files: DataFrame) -> DataFrame:
    return _explode_experiment_entries(files, "fleet", schemas.FLEET_ENTRY_SCHEMA)


def experiment_tasks(files: DataFrame) -> DataFrame:
    return _explode_experiment_entries(files, "tasks", schemas.TASK_SCHEMA)


def experiment_faults(files: DataFrame) -> DataFrame:
    return _explode_experiment_entries(files, "fault_schedule", _SCHEDULED_FAULT_SCHEMA)


def planned_robots(fleets: DataFrame, tasks: DataFrame, faults: DataFrame) -> DataFrame:
    """Enrich each experiment fleet entry with its robot's first listed task and fault count."""
    join_keys = ["file_id", "robot_id"]
    first_tasks_df = tasks.groupBy(*join_keys).agg(
        min_by(struct("start_time_s", "goal_sequence"), "list_pos").alias("task")
    )
    return (
        fleets.join(first_tasks_df, join_keys, "left")
        .join(faults.groupBy(*join_keys).count(), join_keys, "left")
        .select(*fleets.columns, "task.*", coalesce("count", lit(0)).alias("n_faults"))
    )


def _filter_by_kind(files: DataFrame, kind: ConfigKind) -> DataFrame:
    return files.filter(col("kind") == kind)


def _parse_thresholds(files: DataFrame) -> DataFrame:
    document = col("document")

    def get_limit_or_default(key: str, default: float) -> Column:
        return coalesce(finite(document[key]), lit(default)).alias(key)

    return files.withColumn("document", parse_json("body", _THRESHOLDS_SCHEMA)).select(
        "file_id",
        *[
            get_limit_or_default(channel.limit_key, channel.default_limit)
            for channel in CHANNELS
        ],
        document.isNotNull().alias("is_adaptive"),
    )


def _explode_experiment_entries(
    files: DataFrame, key: str, entry_schema: StructType
) -> DataFrame:
    return _explode_entries(
        files, ConfigKind.EXPERIMENT, key, entry_schema, "experiment_id"
    )


def _explode_entries(
    files: DataFrame,
    kind: ConfigKind,
    key: str,
    entry_schema: StructType,
    *parent_fields: str,
) -> DataFrame:
    """Explode each document's `key` array, keeping the top-level string `parent_fields`."""
    # Parse elements individually so that a malformed one doesn't null out the whole array.
    outer_schema = record(**dict.fromkeys(parent_fields, STRING), **{key: STRING_ARRAY})
    return (
        _filter_by_kind(files, kind)
        .select("file_id", inline(array(parse_json("body", outer_schema))))
        .select("file_id", posexplode(key).alias("list_pos", "entry"), *parent_fields)
        .select(
            "file_id",
            "list_pos",
            *parent_fields,
            inline(array(parse_json("entry", entry_schema))),
        )
    )
