"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Lookup tables have a few short columns, so a broadcast stays within about 100 MB.
LOOKUP_ROW_BYTES = 200
MAX_BROADCAST_ROWS = 500_000


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aislewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if the lookup is small, otherwise a sort-merge join.

    `n_rows` is an upper bound on the lookup's row count. The strategy is always hinted because
    Spark can severely underestimate the size of a derived table.
    """
    return broadcast(lookup) if n_rows <= MAX_BROADCAST_ROWS else lookup.hint("merge")


def as_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and choose the join strategy from its actual row count."""
    lookup = materialize(rows)
    return broadcast_if_small(lookup, lookup.count())


def as_text_lookup(rows: DataFrame) -> DataFrame:
    """Like `as_lookup`, but also account for the byte size of arbitrarily long string columns."""
    lookup = materialize(rows)
    row_bytes = LOOKUP_ROW_BYTES + octet_length(concat_ws("", *lookup.columns))
    n_bytes = lookup.select(F.sum(row_bytes)).first()[0] or 0
    return broadcast_if_small(lookup, n_bytes // LOOKUP_ROW_BYTES)
