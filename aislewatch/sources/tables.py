"""Parquet tables in a data directory, read with explicit schemas.

With an explicit schema, Spark plans queries without opening files, reads columns missing from older
files as null, and skips the zero-byte files left by interrupted writes.
"""

import logging
import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from aislewatch import schemas
from aislewatch.functions.numeric import HOUR_MS, MAX_LONG, floor_to
from aislewatch.session import create_local_df
from aislewatch.sources.storage import Storage

# Partition columns by table. Other tables are read recursively, without partition discovery.
PARTITION_COLUMNS = {"anomalies": ["type"]}

# Telemetry is partitioned by `ts` truncated to the hour, in epoch milliseconds.
HOUR_COLUMN = "ts_hour"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

STREAM_BYTES_PER_CORE = 64 * 2**20

log = logging.getLogger(__name__)


class TableScan(NamedTuple):
    rows: DataFrame
    n_skipped_files: int


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return `<folder>/<name>.parquet` if it exists, otherwise `<folder>/<name>`."""
    parquet_path = f"{folder}/{name}.parquet"
    return parquet_path if Storage(spark).exists(parquet_path) else f"{folder}/{name}"


def read_table(
    spark: SparkSession, folder: str, name: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read a table in `schemas.TABLE_SCHEMAS`. With `missing_ok`, a missing table reads as empty."""
    path = table_path(spark, folder, name)
    partitioned = name in PARTITION_COLUMNS
    return read_parquet(
        spark,
        path,
        schemas.TABLE_SCHEMAS[name],
        partitioned=partitioned,
        missing_ok=missing_ok,
    )


def read_tables(
    spark: SparkSession, folder: str, *names: str, missing_ok: bool = False
) -> list[DataFrame]:
    return [read_table(spark, folder, name, missing_ok=missing_ok) for name in names]


def read_recent_telemetry(
    spark: SparkSession, folder: str, span_ms: int, until_ts: int | None = None
) -> DataFrame:
    """Read telemetry covering at least the `span_ms` up to `until_ts` (default: latest message).

    If the table is partitioned by hour, only the matching partitions are listed and read. Otherwise
    the full table is returned, and the caller's filter relies on Parquet statistics to skip data.
    """
    path = table_path(spark, folder, "telemetry")
    partition_specs = [name.partition("=") for name in Storage(spark).names_in(path)]
    if {column for column, _, _ in partition_specs} != {HOUR_COLUMN}:
        return read_table(spark, folder, "telemetry", missing_ok=True)
    hours = [int(value) for _, _, value in partition_specs if value != _NULL_PARTITION]
    upper_bound = max(hours, default=0) if until_ts is None else until_ts
    lower_bound = max(upper_bound - span_ms - HOUR_MS + 1, -MAX_LONG)
    partition_dirs = [
        f"{path}/{HOUR_COLUMN}={hour}"
        for hour in hours
        if lower_bound <= hour <= upper_bound
    ]
    schema = schemas.TABLE_SCHEMAS["telemetry"]
    if not partition_dirs:
        return create_local_df(spark, [], schema)
    reader = spark.read.schema(schemas.record(schema, **{HOUR_COLUMN: schemas.LONG}))
    df = reader.option("basePath", path).parquet(*partition_dirs)
    return df.filter(col(HOUR_COLUMN).between(lower_bound, upper_bound)).select(
        schema.names
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    partitioned: bool = False,
    missing_ok: bool = True,
) -> DataFrame:
    """Recursively read all Parquet files under `path`."""
    if missing_ok and not Storage(spark).exists(path):
        return create_local_df(spark, [], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", not partitioned)
    return (
        reader.parquet(path).select(schema.names)
        if partitioned
        else reader.parquet(path)
    )


def scan_table(spark: SparkSession, folder: str, name: str) -> TableScan:
    """Read a table that may be missing and report skipped zero-byte files without deleting them."""
    path = table_path(spark, folder, name)
    n_skipped = 0
    if Storage(spark).exists(path):
        files_df = data_files(spark, path)
        n_skipped = len(files_df.inputFiles()) - files_df.count()
    if n_skipped:
        log.warning("skipped %d zero-byte files in %s", n_skipped, path)
    return TableScan(read_table(spark, folder, name, missing_ok=True), n_skipped)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-hidden file under `path`.

    Zero-byte files appear in `inputFiles()` but produce no rows.
    """
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, *, bounded: bool = True
) -> DataFrame:
    """Read a stored table as a stream, oldest files first."""
    path = table_path(spark, folder, name)
    schema = schemas.TABLE_SCHEMAS[name]
    partitioned = name in PARTITION_COLUMNS
    return stream_parquet(spark, path, schema, partitioned=partitioned, bounded=bounded)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    partitioned: bool = False,
    bounded: bool = True,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at or under `path`.

    `bounded` caps the micro-batch size. By default, the cap scales with cluster parallelism.
    """
    if Storage(spark).is_file(path):
        # The file stream source accepts a directory or a glob pattern, but not a single file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    reader = spark.readStream.schema(schema).option(
        "recursiveFileLookup", not partitioned
    )
    if bounded:
        default_batch_bytes = (
            STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        reader = reader.option(
            "maxBytesPerTrigger", max_batch_bytes or default_batch_bytes
        )
    return reader.parquet(path).select(schema.names)


def append_batch(rows: DataFrame, label: str, table_dir: str) -> None:
    """Append a labelled micro-batch to a table as a subdirectory, atomically and idempotently."""
    write_once(rows, f"{table_dir}/{label}")


def history_appender(folder: str, name: str) -> Callable[[DataFrame, str], None]:
    """Return an idempotent writer that appends labelled micro-batches to a history table.

    Each batch is written to a hidden staging directory, then its files are moved into the table's
    partitions. The directory remains as a marker until the next batch, so a retry skips the write
    and only moves any remaining files.
    """
    pending_cleanup_dirs = []

    def append(rows: DataFrame, label: str) -> None:
        storage = Storage(rows.sparkSession)
        table_dir = f"{folder}/{name}"
        staging_dir = f"{folder}/{name}/_batches/{label}"
        if storage.exists(f"{table_dir}/_spark_metadata"):
            raise ValueError(
                f"readers of {table_dir} see only the files in its _spark_metadata"
            )
        is_new = write_table(rows, name, staging_dir)
        storage.move_files(staging_dir, table_dir)
        if is_new:
            pending_cleanup_dirs.append(staging_dir)
        if len(pending_cleanup_dirs) > 1:
            storage.remove(pending_cleanup_dirs.pop(0))

    return append


def write_table(rows: DataFrame, name: str, path: str) -> bool:
    """Call `write_once` with the partition columns of the named history table."""
    if name == "telemetry":
        with_hour_df = rows.withColumn(HOUR_COLUMN, floor_to("ts", HOUR_MS))
        return write_once(with_hour_df, path, [HOUR_COLUMN])
    return write_once(rows, path, PARTITION_COLUMNS.get(name, []))


def write_once(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> bool:
    """Write the rows to `folder` unless it already exists. Return whether they were written."""
    writer = rows.write.partitionBy(*partition_by)
    return Storage(rows.sparkSession).create_once(folder, writer.parquet)
