"""Report storage: CSV tables for each evaluation and a single JSON index of all summaries."""

import json
import math
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aislewatch.functions.json_text import json_safe_columns
from aislewatch.schemas import DOUBLE, STRING, record
from aislewatch.session import create_local_df
from aislewatch.sources.storage import Storage

# Metric values keyed by stage, then by metric name.
Summary = Mapping[str, Mapping[str, float | None]]

_SUMMARY_SCHEMA = record(stage=STRING, metric=STRING, value=DOUBLE)


class Report:
    """The report for one evaluation, stored in `<folder>/<evaluation id>/<start time>`.

    Saving another summary for the same evaluation points its index entry to the new tables.
    """

    def __init__(self, spark: SparkSession, folder: str, evaluation_id: str, kind: str):
        if evaluation_id in ("", ".", "..") or "/" in evaluation_id:
            raise ValueError(f"evaluation id {evaluation_id!r} can't name a folder")
        self._spark = spark
        self._folder = folder
        self._evaluation_id = evaluation_id
        self._kind = kind
        self._tables = f"{evaluation_id}/{datetime.now(UTC):%Y-%m-%d_%H%M%S_%f}"

    def write_table(self, name: str, df: DataFrame) -> None:
        """Write the DataFrame as a directory of CSV files with headers."""
        path = f"{self._folder}/{self._tables}/{name}"
        df.select(json_safe_columns(df.schema)).write.csv(path, header=True, escape='"')

    def file_summary(self, summary: Summary) -> DataFrame:
        """Upsert the summary into the index and return it with one row per stage and metric."""
        entry = {
            "evaluation_id": self._evaluation_id,
            "kind": self._kind,
            "timestamp": datetime.now(UTC).isoformat(timespec="microseconds"),
            "tables": self._tables,
            "summary": {
                stage: _nullify_non_finite(metrics)
                for stage, metrics in summary.items()
            },
        }
        entries_by_id = {
            item["evaluation_id"]: item
            for item in read_index(self._spark, self._folder)
        }
        entries_by_id[self._evaluation_id] = entry
        sorted_entries = sorted(
            entries_by_id.values(), key=lambda item: item["timestamp"]
        )
        Storage(self._spark).write_text(
            _index_path(self._folder), json.dumps(sorted_entries, indent=2)
        )
        return summary_to_df(self._spark, summary)


def summary_to_df(spark: SparkSession, summary: Summary) -> DataFrame:
    rows = [
        {"stage": stage, "metric": metric, "value": value}
        for stage, metrics in summary.items()
        for metric, value in _nullify_non_finite(metrics).items()
    ]
    return create_local_df(spark, rows, _SUMMARY_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> list[dict]:
    """Return index entries, oldest first, or an empty list if the index is missing or malformed."""
    storage = Storage(spark)
    path = _index_path(folder)
    if not storage.exists(path):
        return []
    try:
        entries = json.loads(storage.read_text(path), parse_constant=lambda _: None)
    except ValueError:
        return []
    return (
        list(filter(_is_valid_index_entry, entries))
        if isinstance(entries, list)
        else []
    )


def _index_path(folder: str) -> str:
    return f"{folder}/index.json"


def _is_valid_index_entry(entry: object) -> bool:
    required_keys = ("evaluation_id", "timestamp")
    return isinstance(entry, dict) and all(
        isinstance(entry.get(key), str) for key in required_keys
    )


def _nullify_non_finite(metrics: Mapping[str, float | None]) -> dict[str, float | None]:
    return {
        metric: value if value is not None and math.isfinite(value) else None
        for metric, value in metrics.items()
    }
