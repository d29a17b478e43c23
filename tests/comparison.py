"""Helpers to compare query results, ignoring row order and floating-point rounding error."""

import math
import re
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from enum import Enum

import duckdb
from pyspark.sql import DataFrame

from aislewatch import schemas


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted plan. Capturing stdout is unsafe, as jobs plan in multiple threads."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_shuffle_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    with open_tables(data_dir) as connection:
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    actual = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        matches = row.keys() == expected_row.keys() and all(
            _values_match(row[name], expected_row[name]) for name in row
        )
        assert (
            matches
        ), f"{len(actual)} rows against {len(expected)}; got {row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def _sort_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Sort by non-float columns first, so that rounding error cannot reorder rows."""
    normalized = [
        {name: _unwrap_enum(value) for name, value in row.items()} for row in rows
    ]
    float_cols = {
        name
        for row in normalized
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> list[str]:
        names = sorted(row, key=lambda name: (name in float_cols, name))
        return [
            f"{row[n] + 0.0:.6e}" if isinstance(row[n], float) else repr(row[n])
            for n in names
        ]

    return sorted(normalized, key=sort_key)


def _unwrap_enum(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value.value if isinstance(value, Enum) else value


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected
