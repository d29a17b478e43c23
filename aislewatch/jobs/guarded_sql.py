"""Run untrusted SQL against the history tables with read-only access and a result row limit."""

from functools import partial
from itertools import batched

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    struct,
    to_json,
    when,
)

from aislewatch.functions.json_text import json_safe_columns
from aislewatch.functions.sql_text import GuardStatus, validate_statement
from aislewatch.primitives.staging import LOOKUP_ROW_BYTES, broadcast_if_small
from aislewatch.schemas import LONG, STRING, STRING_ARRAY, record
from aislewatch.session import run_concurrently, create_local_df
from aislewatch.sources.history import (
    HISTORY_TABLES,
    SPARK_ERRORS,
    register_history_views,
)
from aislewatch.sources.storage import Storage

MAX_RESULT_ROWS = 500
OK, FAILED, REJECTED = "ok", "failed", "rejected"

# Statements are planned in batches to bound memory usage.
STATEMENTS_PER_BATCH = 200

RESULT_SCHEMA = record(
    statement=STRING,
    status=STRING,
    column_names=STRING_ARRAY,
    n_rows=LONG,
    rows=STRING,
    error=STRING,
)

# Built-in functions that call arbitrary JVM methods.
_REFLECTION_FUNCTIONS = ("java_method", "reflect", "try_reflect")

# Plan leaf nodes whose rows come from the statement itself rather than a data source.
_ALLOWED_LEAF_NODES = (
    "OneRowRelation",
    "LocalRelation",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
)


class SqlConsole:
    """Runs statements in an isolated session against a history snapshot taken at initialization.

    The read-only guard validates the SQL text first. The console then validates the query plan and
    blocks reads outside the history tables, JVM reflection calls and script transformations.

    Args:
        output_dir: A new directory. Executors write each statement's result under it as one JSON
            line, with `rows` as a JSON array of objects.
    """

    def __init__(self, spark: SparkSession, history_dir: str, output_dir: str):
        if Storage(spark).names_in(output_dir):
            raise FileExistsError(f"{output_dir} already holds results")
        self._output_dir = output_dir
        self._lots = []
        self._session = spark.newSession()
        self._session.conf.set("spark.sql.runSQLOnFiles", "false")
        for name in _REFLECTION_FUNCTIONS:
            self._session.udf.register(name, _reject_reflection_call)
        register_history_views(self._session, history_dir)

    def run_all(self, statements: DataFrame) -> DataFrame:
        """Run each row's `statement` and add the `RESULT_SCHEMA` columns.

        Each distinct statement that passes the guard runs once per console; its result is reused.
        """
        spark = statements.sparkSession
        validated = statements.withColumn(
            "verdict", validate_statement(col("statement"))
        )
        is_allowed = col("verdict") == GuardStatus.ALLOWED
        pending = validated.filter(is_allowed).select("statement").distinct()
        if self._lots:
            pending = pending.join(self._delivered(spark), "statement", "left_anti")
        for batch in batched(pending.toLocalIterator(), STATEMENTS_PER_BATCH):
            self._run_lot(spark, [row.statement for row in batch])

        rejection_message = concat(lit("refused by the read-only guard: "), "verdict")
        return (
            validated.join(self._delivered(spark), "statement", "left")
            .withColumn("status", when(is_allowed, col("status")).otherwise(REJECTED))
            .withColumn(
                "error", when(is_allowed, col("error")).otherwise(rejection_message)
            )
            .drop("verdict")
        )

    def with_rows(self, statements: DataFrame) -> DataFrame:
        """Add this console's stored `rows` for each `statement`, or null, without executing it."""
        results = self._delivered(statements.sparkSession).select("statement", "rows")
        return statements.join(results, "statement", "left")

    def _run_lot(self, spark: SparkSession, statements: list[str]) -> None:
        batch_dir = f"{self._output_dir}/lot-{len(self._lots)}"
        tasks = [
            partial(self._deliver, sql, f"{batch_dir}/{i}")
            for i, sql in enumerate(statements)
        ]
        if failures := list(filter(None, run_concurrently(spark, tasks))):
            create_local_df(spark, failures, RESULT_SCHEMA).coalesce(1).write.json(
                f"{batch_dir}/failed"
            )
        self._lots.append(batch_dir)

    def _delivered(self, spark: SparkSession) -> DataFrame:
        if not self._lots:
            return create_local_df(spark, [], RESULT_SCHEMA)
        results = spark.read.schema(RESULT_SCHEMA).json(
            self._lots, recursiveFileLookup=True
        )
        n_bytes = Storage(spark).size_of(self._output_dir)
        return broadcast_if_small(results, n_bytes // LOOKUP_ROW_BYTES)

    def _deliver(self, statement: str, result_dir: str) -> dict | None:
        """Execute the statement and write its result. Return an error record if it fails."""
        try:
            result = self._session.sql(statement).limit(MAX_RESULT_ROWS)
            _validate_plan(result._jdf.queryExecution().analyzed())
            _to_result_row(statement, result).write.json(result_dir)
        except (*SPARK_ERRORS, PermissionError) as error:
            return {
                "statement": statement,
                "status": FAILED,
                "error": _format_error(error),
            }
        return None


def _validate_plan(plan: JavaObject) -> None:
    """Reject an analysed plan that runs a script or reads data outside the history views."""
    node_name = plan.nodeName()
    if (
        node_name == "View"
        and plan.desc().identifier().unquotedString().lower() in HISTORY_TABLES
    ):
        return
    if node_name == "ScriptTransformation":
        raise PermissionError("statements may not run scripts")
    children = plan.children()
    if (
        node_name == "View"
        or children.isEmpty()
        and node_name not in _ALLOWED_LEAF_NODES
    ):
        raise PermissionError(f"statements may only read {', '.join(HISTORY_TABLES)}")
    for subplans in (children, plan.subqueries()):
        for i in range(subplans.size()):
            _validate_plan(subplans.apply(i))


def _to_result_row(statement: str, result: DataFrame) -> DataFrame:
    """Serialize a row-limited result into a single row.

    Columns are referenced by position because their names may be duplicated or contain dots.
    """
    renamed = result.toDF(*[f"column_{i}" for i in range(len(result.columns))])
    fields = [
        value.alias(name)
        for value, name in zip(json_safe_columns(renamed.schema), result.columns)
    ]
    json_rows = collect_list(to_json(struct(*fields), {"ignoreNullFields": "false"}))
    return renamed.coalesce(1).select(
        lit(statement).alias("statement"),
        lit(OK).alias("status"),
        lit(result.columns).alias("column_names"),
        count("*").alias("n_rows"),
        concat(lit("["), array_join(json_rows, ","), lit("]")).alias("rows"),
    )


def _format_error(error: Exception) -> str:
    """Return the error message without stack frames."""
    lines = (
        line
        for line in str(error).splitlines()
        if line.strip() and not line.startswith("\t")
    )
    return "\n".join(lines)


def _reject_reflection_call(*arguments) -> str:
    raise PermissionError("statements may not call JVM methods")
