"""Text scoring with an n-gram language model stored in a log-frequency Bloom filter.

Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. Every
n-gram in the training text is counted without pruning, and the filter stores the quantised counts
in about two bytes each. N-grams are keyed by 64-bit hashes.

A word's probability interpolates from the unigram up: `(c(hw) + m * lower) / (c(h) + m)` for each
longer context `h`. This is Witten-Bell smoothing with `m` estimated from `c(h)` by Heaps' law, so
the filter only needs to store counts.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from aislewatch.llm.arrays import (
    lengths_to_offsets,
    distinct,
    factorize,
    mix64,
    concat_ranges,
    hash_to_bucket,
    segment_sums,
)
from aislewatch.llm.batches import (
    MEGABYTE,
    arrow_schema,
    iter_chunks,
    estimate_text_bytes,
)
from aislewatch.llm.bloom import (
    MAX_LEVEL,
    LogFrequencyFilter,
    build_block,
    dequantize_levels,
)
from aislewatch.llm.packets import (
    PACKETS_SCHEMA,
    PacketShuffle,
    Records,
    estimate_bucket_count,
)
from aislewatch.llm.shipping import PickleByValue
from aislewatch.llm.words import Words
from aislewatch.primitives.staging import materialize

SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
MAX_BROADCAST_BYTES = 192 * MEGABYTE

SMOOTHING_COUNT = 0.1
BACKOFF_WEIGHT = 8.0
HEAPS_EXPONENT = 0.75

# The end token's key, also used as the start token that gives the first word its context.
END_TOKEN_HASH = 0x5851F42D4C957F2D

_BLOCKS_SCHEMA = "bucket long, bits binary, words binary, word_counts binary, n_words long, n_tokens long"


@dataclass(frozen=True)
class ModelMetadata:
    order: int
    n_buckets: int
    n_tokens: int
    n_words: int
    n_bytes: int


@dataclass(frozen=True)
class NgramModel:
    """A trained model. Each `blocks` row holds a key range's filter block and exact word counts."""

    blocks: DataFrame
    shape: ModelMetadata


def train_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count the n-grams of up to `order` tokens in every `text` and build the Bloom filter.

    A null or empty text contributes only the end token. Duplicate rows are each counted.
    """
    texts = docs.select(col("text").cast("string"))
    n_buckets = estimate_bucket_count(
        texts.agg(estimate_text_bytes()).first()[0] * max(order - 1, 1)
    )
    shuffle = PacketShuffle(
        {"key": "u8", "count": "i8", "is_word": "?"}, n_buckets, _sum_by_key
    )
    schema = arrow_schema(_BLOCKS_SCHEMA)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for chunk in iter_chunks(batches, 4 * MEGABYTE):
            ngrams = Ngrams(chunk["text"], order)
            for n, (keys, positions) in enumerate(zip(ngrams.keys, ngrams.usable), 1):
                keys, counts = np.unique(keys[positions], return_counts=True)
                fields = {
                    "key": keys,
                    "count": counts,
                    "is_word": np.full(len(keys), n == 1),
                }
                yield {"bucket": hash_to_bucket(keys, n_buckets), **fields}

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_build_block_row(_sum_by_key(shuffle.unpack(bucket)))], schema
        )

    packets = texts.mapInArrow(
        lambda batches: shuffle.pack_all(count_ngrams(batches)), PACKETS_SCHEMA
    )
    blocks = materialize(
        shuffle.by_bucket(packets).applyInArrow(reduce_bucket, _BLOCKS_SCHEMA)
    )
    n_bytes = octet_length("bits") + octet_length("words") + octet_length("word_counts")
    totals = blocks.agg(F.sum("n_tokens"), F.sum("n_words"), F.sum(n_bytes)).first()
    return NgramModel(
        blocks, ModelMetadata(order, n_buckets, *(total or 0 for total in totals))
    )


def score_documents(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return one `SCORES_SCHEMA` row per input row, regardless of `doc_id`, dropping other columns.

    `score` is the log10 probability of the full text. `base_score` is a baseline from the exact,
    additively smoothed unigram model, and `n_known` counts in-vocabulary tokens. A null or empty
    text is scored as just the end token. A model with no training data scores every row 0.

    A model of up to `max_broadcast_bytes` is broadcast to avoid shuffling `docs`. For larger models,
    lookups are shuffled to the filter blocks instead. Both strategies give the same scores.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    if model.shape.n_bytes > max_broadcast_bytes:
        return _score_with_shuffle(texts, model)
    metadata = model.shape
    schema = arrow_schema(SCORES_SCHEMA)
    sc = docs.sparkSession.sparkContext
    broadcast_counts = sc.broadcast(
        NgramCounts(model.blocks.toLocalIterator(), metadata.n_buckets)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2 * MEGABYTE):
            scores = _score_chunk(
                chunk,
                metadata,
                broadcast_counts.value.filter.levels,
                broadcast_counts.value.of_words,
            )
            yield pa.RecordBatch.from_pydict(scores, schema)

    return texts.mapInArrow(score_partition, SCORES_SCHEMA)


class Ngrams:
    """Hashed n-grams for a batch of texts, each padded with a start and an end token.

    `keys[n - 1]` holds the hash of the n-gram ending at each position. `usable[n - 1]` lists the
    positions of words and end tokens that have enough context within their own text.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = Words(texts, lower=True)
        self.bounds = lengths_to_offsets(words.counts + 2)
        tokens = np.full(self.bounds[-1], END_TOKEN_HASH, np.uint64)
        tokens[concat_ranges(self.bounds[:-1] + 1, words.counts)] = words.hashes()
        positions = concat_ranges(np.zeros_like(words.counts), words.counts + 2)
        self.keys = [tokens]
        for _ in range(1, order):
            self.keys.append(mix64(3 * np.roll(self.keys[-1], 1) + tokens))
        self.usable = [
            np.flatnonzero(positions >= max(n_context, 1)) for n_context in range(order)
        ]


class NgramCounts(PickleByValue):
    """An in-memory count lookup over some or all of a model's blocks."""

    def __init__(self, blocks: Iterable[Mapping], n_buckets: int):
        self.filter = LogFrequencyFilter(n_buckets)
        vocabularies = []
        for block in blocks:
            self.filter.add_block(block["bucket"], block["bits"])
            vocabularies.append((block["bucket"], block["words"], block["word_counts"]))
        vocabularies.sort()
        self._words = np.frombuffer(
            b"".join(words for _, words, _ in vocabularies), np.uint64
        )
        self._counts = np.frombuffer(
            b"".join(counts for _, _, counts in vocabularies), np.int64
        )

    def of_words(self, keys: np.ndarray) -> np.ndarray:
        return _look_up(keys, self._words, self._counts)


def _sum_by_key(partial: Records) -> Records:
    """Sum partial counts into one record per key, sorted by key."""
    _, unique_indices, inverse = factorize(partial["key"])
    totals = np.bincount(inverse, partial["count"]).astype(np.int64)
    return {name: values[unique_indices] for name, values in partial.items()} | {
        "count": totals
    }


def _build_block_row(totals: Records) -> dict:
    keys = totals["key"]
    counts = totals["count"]
    is_word = totals["is_word"]
    return {
        "bucket": totals["bucket"][0],
        "bits": build_block(keys, counts),
        "words": keys[is_word].tobytes(),
        "word_counts": counts[is_word].tobytes(),
        "n_words": is_word.sum(),
        "n_tokens": counts[is_word].sum(),
    }


def _score_chunk(
    chunk: pa.RecordBatch,
    metadata: ModelMetadata,
    get_levels: Callable[[np.ndarray, np.ndarray | int], np.ndarray],
    get_word_counts: Callable[[np.ndarray], np.ndarray],
) -> dict:
    ngrams = Ngrams(chunk["text"], metadata.order)
    n_tokens = np.diff(ngrams.bounds) - 1
    total = metadata.n_tokens + SMOOTHING_COUNT * (metadata.n_words + 1)

    def sum_per_text(values: np.ndarray, dtype: type) -> np.ndarray:
        return segment_sums(
            values[ngrams.usable[0]], lengths_to_offsets(n_tokens), dtype
        )

    words, word_ids = np.unique(ngrams.keys[0], return_inverse=True)
    counts = get_word_counts(words)
    levels = get_levels(words, MAX_LEVEL)[word_ids]
    probabilities = (dequantize_levels(levels) + SMOOTHING_COUNT) / total
    for keys, positions in zip(ngrams.keys[1:], ngrams.usable[1:]):
        # An n-gram is no more frequent than its prefix or suffix. Capping its level accordingly
        # reduces filter probes and false positives.
        unique_keys, inverse = np.unique(keys[positions], return_inverse=True)
        max_levels = np.empty(len(unique_keys), np.int64)
        max_levels[inverse] = np.minimum(levels[positions - 1], levels[positions])
        context_counts = dequantize_levels(levels[positions - 1])
        levels[positions] = get_levels(unique_keys, max_levels)[inverse]
        backoff = BACKOFF_WEIGHT * np.maximum(context_counts, 1) ** HEAPS_EXPONENT
        smoothed_counts = (
            dequantize_levels(levels[positions]) + backoff * probabilities[positions]
        )
        probabilities[positions] = smoothed_counts / (context_counts + backoff)
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": n_tokens,
        "n_known": sum_per_text((counts > 0)[word_ids], np.int64),
        "train_tokens": np.full(len(chunk), metadata.n_tokens),
        "base_score": sum_per_text(
            np.log10((counts + SMOOTHING_COUNT) / total)[word_ids], float
        ),
        "score": sum_per_text(np.log10(np.minimum(probabilities, 1)), float),
    }


def _score_with_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts by hash-partitioning them into shards and shuffling lookups to the model blocks.

    Each shard (the `sheaf` field) requests each of its distinct n-grams once. To keep responses
    small, they identify their request by `place`, its index in the shard's sorted keys.
    """
    metadata = model.shape
    schema = arrow_schema(SCORES_SCHEMA)
    n_shards = estimate_bucket_count(texts.agg(estimate_text_bytes()).first()[0])
    request_shuffle = PacketShuffle(
        {"key": "u8", "sheaf": "u4", "place": "u4"}, metadata.n_buckets
    )
    response_shuffle = PacketShuffle(
        {"place": "u4", "level": "u1", "count": "i8"}, n_shards
    )

    def get_distinct_keys(shard: pa.Table) -> np.ndarray:
        return distinct(
            np.concatenate(Ngrams(shard["text"].combine_chunks(), metadata.order).keys)
        )

    def build_requests(shard: pa.Table) -> pa.Table:
        keys = get_distinct_keys(shard)
        shard_ids = np.full(len(keys), shard["bucket"][0].as_py())
        indices = np.arange(len(keys))
        buckets = hash_to_bucket(keys, metadata.n_buckets)
        return request_shuffle.pack(buckets, key=keys, sheaf=shard_ids, place=indices)

    def probe_block(packets: pa.Table, block: pa.Table) -> pa.Table:
        records = request_shuffle.unpack(packets)
        lookup = NgramCounts(
            [row | {"bucket": 0} for row in block.to_pylist()], n_buckets=1
        )
        levels = lookup.filter.levels(records["key"])
        counts = lookup.of_words(records["key"])
        return response_shuffle.pack(
            records["sheaf"], place=records["place"], level=levels, count=counts
        )

    def score_shard(packets: pa.Table, shard: pa.Table) -> pa.Table:
        records = response_shuffle.unpack(packets)
        order = np.argsort(records["place"])
        shard_keys = get_distinct_keys(shard)
        levels = records["level"][order]
        counts = records["count"][order]

        def get_levels(keys: np.ndarray, max_levels: np.ndarray | int) -> np.ndarray:
            return np.minimum(_look_up(keys, shard_keys, levels), max_levels)

        scores = [
            _score_chunk(
                chunk,
                metadata,
                get_levels,
                lambda keys: _look_up(keys, shard_keys, counts),
            )
            for chunk in iter_chunks(shard.to_batches())
        ]
        batches = [pa.RecordBatch.from_pydict(columns, schema) for columns in scores]
        return pa.Table.from_batches(batches, schema)

    shard_id = pmod(xxhash64("doc_id", "text"), lit(n_shards))
    shards = texts.withColumn("bucket", shard_id).groupBy("bucket")
    requests = request_shuffle.by_bucket(
        shards.applyInArrow(build_requests, PACKETS_SCHEMA)
    )
    responses = requests.cogroup(model.blocks.groupBy("bucket")).applyInArrow(
        probe_block, PACKETS_SCHEMA
    )
    return (
        response_shuffle.by_bucket(responses)
        .cogroup(shards)
        .applyInArrow(score_shard, SCORES_SCHEMA)
    )


def _look_up(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each key's value by binary search, returning 0 for missing keys."""
    if len(sorted_keys) == 0:
        return np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], 0).astype(np.int64)
