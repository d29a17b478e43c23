"""File operations on any file system accessible to Spark."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Storage:
    """Hadoop FileSystem wrapper. Accepts plain paths and URIs like `hdfs://...` or `abfss://...`."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in `folder`, or an empty list if it is missing."""
        fs, hadoop_path = self._resolve(folder)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._resolve(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._hadoop.Path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_files(self, source: str, target: str) -> None:
        """Recursively move non-hidden files from `source` to `target`, keeping relative paths."""
        self.make_folder(target)
        for name in self.names_in(source):
            move = self.move if self.is_file(f"{source}/{name}") else self.move_files
            move(f"{source}/{name}", f"{target}/{name}")

    def size_of(self, path: str) -> int:
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def remove(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file via a temporary file, so readers never see a partial write."""
        fs, temp_path = self._resolve(_hidden_temp_path(path))
        stream = fs.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        # A plain rename replaces a local file atomically, whereas OVERWRITE takes two steps.
        if fs.rename(temp_path, self._hadoop.Path(path)):
            return
        rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings)
        context.rename(temp_path, self._hadoop.Path(path), rename_options)

    def create_once(self, folder: str, write: Callable[[str], None]) -> bool:
        """Call `write` on a hidden staging directory, then rename it to `folder`.

        Does nothing if `folder` exists, so micro-batch retries are idempotent. Returns whether
        anything was written.
        """
        if self.exists(folder):
            return False
        staging_dir = _hidden_temp_path(folder)
        write(staging_dir)
        self.move(staging_dir, folder)
        return True

    def _resolve(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        # Bypass local checksums, which would make a file unreadable after a manual edit.
        is_local = fs.getUri().getScheme() == "file"
        return fs.getRawFileSystem() if is_local else fs, hadoop_path


def _hidden_temp_path(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f"_{name}.{uuid.uuid4().hex}")
