"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document of 2,748 tokens becomes sequences of 2048, 512, 128, 32, 16, 8 and 4. Sequences of equal
length form a bucket, and a training batch is drawn from one bucket, so no padding is needed and no
sequence crosses a document boundary. Token ids are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, floor, greatest, lit

from aislewatch.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from aislewatch.llm.batches import arrow_schema, iter_chunks
from aislewatch.llm.tokens import ID_TYPE, Segments, broadcast_encoder
from aislewatch.llm.words import split_at_offsets
from aislewatch.primitives.staging import as_lookup, materialize

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, shard int, slot long"


def pack_documents(
    docs: DataFrame,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
) -> DataFrame:
    """Return one row per training sequence by applying `decompose`, then `bucket_pieces`."""
    pieces = decompose(
        docs, end_id=end_id, tokenizer_path=tokenizer_path, max_length=max_length
    )
    return bucket_pieces(pieces, batch_tokens)


def decompose(
    docs: DataFrame,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
) -> DataFrame:
    """Split each document's token ids, plus `end_id`, into descending power-of-two pieces.

    Each piece has a `doc_id`, a `start` offset into the document's `doc_tokens` ids, a `length`
    and `ids` encoded as little-endian 32-bit integers. `slot` is its index among the pieces of
    that length in its `shard` (input partition).

    A null or empty text yields only `end_id`; a long one yields many pieces of `max_length`. Every
    row is a document, even if its `doc_id` is null or duplicated. Other columns are dropped.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    schema = arrow_schema(PIECES_SCHEMA)
    lengths = max_length >> np.arange(max_length.bit_length())

    def decompose_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prior_counts = np.zeros(len(lengths), np.int64)
        for chunk in iter_chunks(batches):
            ids, bounds = Segments(chunk["text"], encoder.value).ids()
            ids = np.insert(ids, bounds[1:], end_id)
            doc_tokens = np.diff(bounds) + 1
            piece_counts = doc_tokens[:, None] // lengths
            piece_counts[:, 1:] %= 2
            rows, buckets = np.divmod(
                lengths_to_segment_ids(piece_counts.ravel()), len(lengths)
            )
            offsets = lengths_to_offsets(lengths[buckets])
            running_counts = prior_counts + np.cumsum(
                buckets[:, None] == np.arange(len(lengths)), axis=0
            )
            prior_counts = running_counts[-1]
            columns = {
                "doc_id": chunk["doc_id"].take(rows),
                "start": offsets[:-1] - lengths_to_offsets(doc_tokens)[rows],
                "length": lengths[buckets],
                "doc_tokens": doc_tokens[rows],
                "ids": split_at_offsets(ids, offsets * ID_TYPE.itemsize).view(
                    pa.large_binary()
                ),
                "shard": np.full(len(rows), TaskContext.get().partitionId()),
                "slot": running_counts[np.arange(len(rows)), buckets] - 1,
            }
            yield pa.RecordBatch.from_pydict(columns, schema)

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(decompose_partition, PIECES_SCHEMA)


def bucket_pieces(pieces: DataFrame, batch_tokens: int = 2**19) -> DataFrame:
    """Assign each piece from `decompose` its own sequence in `bucket` log2(length), at `offset` 0.

    `sequence_id` is contiguous from 0, one bucket after another. `batch` indexes the groups of
    `batch_tokens` tokens within a bucket; only the last may be partial. Ids depend on the input
    partitioning, so the pieces are materialized first to keep them stable if an executor is lost.
    """
    materialized = materialize(pieces)
    counts = materialized.groupBy("length", "shard").count()
    shard_window = Window.partitionBy("length").orderBy("shard")
    shard_offsets = counts.select(
        "length",
        "shard",
        (F.sum("count").over(shard_window) - col("count")).alias("first_slot"),
        "count",
    )
    shard_offsets = as_lookup(shard_offsets)
    bucket_sizes = shard_offsets.groupBy("length").agg(F.sum("count")).collect()
    bucket_offset = sum(
        (col("length") < length).cast("long") * n for length, n in bucket_sizes
    )

    index_in_bucket = col("first_slot") + col("slot")
    batch_size = greatest(floor(batch_tokens / col("length")), lit(1))
    index_columns = {
        "sequence_id": index_in_bucket + bucket_offset,
        "offset": lit(0).cast("long"),
        "bucket": bit_count(col("length") - 1),
        "batch": floor(index_in_bucket / batch_size),
    }
    passthrough = [
        name for name in pieces.columns if name not in ("shard", "slot", *index_columns)
    ]
    return materialized.join(shard_offsets.drop("count"), ["length", "shard"]).select(
        *passthrough, *(value.alias(name) for name, value in index_columns.items())
    )
