"""Run vectorized text processing in Spark tasks, in chunks of bounded byte size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewatch.llm.arrays import lengths_to_offsets

MEGABYTE = 2**20

# Estimated per-row overhead on top of the text. Limits the number of short texts in a chunk.
ROW_BYTES = 256

_STRING_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` of string data. An oversized row gets its own slice."""
    for batch in batches:
        string_cols = [
            column for column in batch.columns if column.type in _STRING_TYPES
        ]
        n_bytes = sum(
            pc.binary_length(column).fill_null(0).to_numpy() for column in string_cols
        )
        offsets = lengths_to_offsets(n_bytes + ROW_BYTES)
        start = 0
        while start < batch.num_rows:
            end = max(
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
                start + 1,
            )
            yield batch.slice(start, end - start)
            start = end
        _release_freed_memory()


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_arrow_columns(
    docs: DataFrame,
    output_ddl: str,
    compute: Callable[[pa.RecordBatch], Mapping[str, object]],
    *,
    inputs: Mapping[str, Column] | None = None,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add the columns in `output_ddl` by applying `compute` to chunks of `text` and any `inputs`.

    Only `text` and `inputs` are sent to Python. Existing columns of the same name are overwritten.
    """
    schema = arrow_schema(output_ddl)

    @arrow_udf(StructType.fromDDL(output_ddl))
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        ):
            yield pa.RecordBatch.from_pydict(compute(chunk), schema).to_struct_array()

    input_cols = {"text": col("text").cast("string"), **(inputs or {})}
    input_struct = struct(*(column.alias(name) for name, column in input_cols.items()))
    result_col = unique_column_name(docs, "annotations")
    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return (
        docs.withColumn(result_col, compute_udf.asNondeterministic()(input_struct))
        .withColumns({name: col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def estimate_text_bytes() -> Column:
    """Return an aggregate of total text bytes plus row overhead, as estimated by `iter_chunks`."""
    row_size = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    return coalesce(F.sum(row_size), lit(0))


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc would retain it in reused workers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
