"""Crash-safe checkpointing for small amounts of job progress metadata."""

import json

from pyspark.sql import SparkSession

from aislewatch.sources.storage import Storage


class Journal:
    """A JSON value stored as sequentially numbered files; the highest number is current.

    Many file systems overwrite a file by deleting it first, so entries are never overwritten. An
    entry written by this instance is deleted once the next one is committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark)
        self._folder = folder
        self._number = self._inherited = max(
            map(int, self._storage.names_in(folder)), default=-1
        )

    def read(self, default: object) -> object:
        return (
            json.loads(self._storage.read_text(self._path(0)))
            if self._number >= 0
            else default
        )

    def write(self, value: object) -> None:
        self._storage.write_text(self._path(1), json.dumps(value))
        if self._number > self._inherited:
            self._storage.remove(self._path(0))
        self._number += 1

    def _path(self, offset: int) -> str:
        return f"{self._folder}/{self._number + offset:010d}"
