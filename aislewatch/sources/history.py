"""History table views for ad-hoc SQL, with schemas inferred and merged from the data files."""

import logging
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from aislewatch.schemas import INT, LONG, STRING, record
from aislewatch.session import run_concurrently, create_local_df, union_all
from aislewatch.sources.storage import Storage
from aislewatch.sources.tables import PARTITION_COLUMNS, data_files, table_path

HISTORY_TABLES = ("telemetry", "anomalies", "injected_faults", "predictions")

# Exceptions Spark raises when query planning or execution fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_DESCRIPTION_SCHEMA = record(
    table_name=STRING, status=STRING, n_columns=INT, n_rows=LONG, n_with_run=LONG
)

log = logging.getLogger(__name__)


class TableStatus(StrEnum):
    LOADED = "loaded"
    ABSENT = "absent"
    UNREADABLE = "unreadable"


@dataclass(frozen=True)
class HistoryTable:
    name: str
    status: TableStatus
    rows: DataFrame | None = None


def register_history_views(spark: SparkSession, folder: str) -> list[HistoryTable]:
    """Register a snapshot of each readable table as a temporary view of the same name."""
    tables = run_concurrently(
        spark, [partial(_open_table, spark, folder, name) for name in HISTORY_TABLES]
    )
    for table in tables:
        if table.rows is None:
            spark.catalog.dropTempView(table.name)
        else:
            table.rows.createOrReplaceTempView(table.name)
    return tables


def describe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Register the views and return each table's status and, if loaded, row and column counts."""
    return union_all(
        _describe(spark, table) for table in register_history_views(spark, folder)
    )


def _open_table(spark: SparkSession, folder: str, name: str) -> HistoryTable:
    path = table_path(spark, folder, name)
    if not Storage(spark).names_in(path):
        return HistoryTable(name, TableStatus.ABSENT)
    try:
        return HistoryTable(name, TableStatus.LOADED, _read_merged(spark, path, name))
    except SPARK_ERRORS as error:
        if data_files(spark, path).isEmpty():
            return HistoryTable(name, TableStatus.ABSENT)
        log.warning("history table %s is unreadable: %.300s", name, error)
        return HistoryTable(name, TableStatus.UNREADABLE)


def _read_merged(spark: SparkSession, path: str, name: str) -> DataFrame:
    options = {
        "mergeSchema": True,
        "recursiveFileLookup": name not in PARTITION_COLUMNS,
    }
    try:
        return spark.read.options(**options).parquet(path)
    except SPARK_ERRORS:
        # A zero-byte file breaks schema merging but not a scan, whereas a corrupt file breaks both.
        schema = (
            spark.read.options(**options, ignoreCorruptFiles=True).parquet(path).schema
        )
        df = spark.read.schema(schema).options(**options).parquet(path)
        df.count()
        return df


def _describe(spark: SparkSession, table: HistoryTable) -> DataFrame:
    if table.rows is None:
        status_row = {"table_name": table.name, "status": table.status}
        return create_local_df(spark, [status_row], _DESCRIPTION_SCHEMA)
    run_id = col("run_id") if "run_id" in table.rows.columns else lit(None)
    return spark.table(table.name).select(
        lit(table.name).alias("table_name"),
        lit(table.status).alias("status"),
        lit(len(table.rows.columns)).alias("n_columns"),
        count("*").alias("n_rows"),
        count(run_id).alias("n_with_run"),
    )
