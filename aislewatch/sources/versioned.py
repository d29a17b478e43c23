"""A versioned table that supports repeated full overwrites with concurrent readers."""

import re
from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewatch.session import create_local_df
from aislewatch.sources.storage import Storage
from aislewatch.sources.tables import read_parquet, write_once

# Retain some older versions, since readers may still be scanning them.
MAX_RETAINED_VERSIONS = 10

_VERSION_PATTERN = re.compile(r"version-(?P<number>\d{10})(?:-(?P<label>.+))?")


class VersionedTable:
    """A table stored as full snapshots in `<folder>/version-<number>`; the highest is current.

    Versions are committed atomically, so readers never see a partial write and a failed run leaves
    the table unchanged. An instance deletes expired versions only if it wrote them.
    """

    def __init__(
        self, folder: str, schema: StructType, partition_by: Sequence[str] = ()
    ):
        self._folder = folder
        self._schema = schema
        self._partition_by = partition_by
        self._written = deque()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none."""
        current_version = self._current(spark)
        if current_version is None:
            return create_local_df(spark, [], self._schema)
        path = f"{self._folder}/{current_version.string}"
        return read_parquet(
            spark, path, self._schema, partitioned=bool(self._partition_by)
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the rows as a new version and read them back from storage."""
        self._add_version(rows, suffix="")
        return self.read(rows.sparkSession)

    def update(
        self,
        spark: SparkSession,
        label: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Write `transform(current rows)` as a new version tagged with the micro-batch label.

        Does nothing if the current version already has this label, so retries are idempotent.
        """
        current_version = self._current(spark)
        if current_version is None or current_version["label"] != label:
            self._add_version(transform(self.read(spark)), suffix=f"-{label}")

    def _add_version(self, rows: DataFrame, suffix: str) -> None:
        current_version = self._current(rows.sparkSession)
        next_number = int(current_version["number"]) + 1 if current_version else 0
        path = f"{self._folder}/version-{next_number:010d}{suffix}"
        if not write_once(rows.select(self._schema.names), path, self._partition_by):
            raise FileExistsError(f"another job has written {path} in the meantime")
        self._written.append(path)
        if len(self._written) > MAX_RETAINED_VERSIONS:
            Storage(rows.sparkSession).remove(self._written.popleft())

    def _current(self, spark: SparkSession) -> re.Match | None:
        names_descending = reversed(Storage(spark).names_in(self._folder))
        return next(
            filter(None, map(_VERSION_PATTERN.fullmatch, names_descending)), None
        )
