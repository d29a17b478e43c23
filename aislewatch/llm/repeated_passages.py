"""Substring deduplication: cut out the passages that an earlier document already has.

Every window of consecutive words gets a Rabin-Karp hash. Spark groups the hashes, each group tells
which occurrences come after the first document's, and those merge into maximal removal spans.

Windows count as equal if they agree in a 64-bit hash and in their bucket, which comes from a second
hash. Buckets have a fixed size, so the chance of a false match stays near 1e-14 per window at any
corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct, xxhash64

from aislewatch.llm.arrays import (
    interval_mask,
    mix64,
    concat_ranges,
    duplicate_indices,
    run_start_mask,
    hash_to_bucket,
    segment_sums,
)
from aislewatch.llm.batches import (
    with_arrow_columns,
    arrow_schema,
    iter_chunks,
    estimate_text_bytes,
    unique_column_name,
)
from aislewatch.llm.packets import (
    PACKETS_SCHEMA,
    PacketShuffle,
    Records,
    estimate_bucket_count,
)
from aislewatch.llm.words import SPANS_TYPE, Words, rolling_hashes
from aislewatch.primitives.staging import broadcast_if_small, materialize

BUCKET_HASH_BASE = 0xAF251AF3B0F025B5

_POSITION_FIELDS = {"doc_id": "i8", "variant": "i8", "start": "u4"}
_RUNS_SCHEMA = f"doc_id long, variant long, runs {SPANS_TYPE}"


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Add `n_words`, `n_removed`, `removed_spans` (word ranges) and `clean_text` to each row.

    Words are split on ASCII whitespace and not normalized. A word is removed if it is in a window
    that also occurs in a document with a smaller `doc_id`, so the first document keeps all its
    occurrences of a passage. `clean_text` preserves the formatting of the remaining text.

    Rows with a null `doc_id`, or whose text is null, empty or shorter than a window, are unchanged
    and cause no removals. Rows that share a `doc_id` are each compared against smaller ids only.
    Long texts are not truncated.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    n_bytes, max_rows_per_id = (
        docs_with_id.groupBy("doc_id")
        .agg(estimate_text_bytes().alias("n_bytes"), count("*").alias("n_rows"))
        .agg(F.sum("n_bytes"), F.max("n_rows"))
        .first()
    )
    # The text hash disambiguates duplicate ids but enlarges every record; skip it for unique ids.
    variant = lit(0).cast("long") if max_rows_per_id == 1 else xxhash64("text")
    texts = docs_with_id.select(
        col("doc_id").cast("long"), variant.alias("variant"), "text"
    )
    runs = materialize(
        _find_repeated_runs(texts, window_words, estimate_bucket_count(n_bytes or 0))
    )
    n_runs = runs.agg(F.sum(size("runs"))).first()[0] or 0

    match_col = unique_column_name(docs, "found")
    lookup = broadcast_if_small(runs.select(struct("*").alias(match_col)), n_runs)
    join_condition = (col("doc_id") == col(match_col)["doc_id"]) & (
        variant == col(match_col)["variant"]
    )
    deduplicated = with_arrow_columns(
        docs.join(lookup, join_condition, "left"),
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, clean_text string",
        lambda chunk: _remove_spans(chunk, window_words),
        inputs={"runs": col(match_col)["runs"]},
    )
    return deduplicated.withColumn("clean_text", coalesce("clean_text", "text")).drop(
        match_col
    )


def _find_repeated_runs(texts: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Per text, the runs of words at which a window of an earlier document starts.

    Of a window that a text has several times, only one occurrence is listed.
    """
    window_shuffle = PacketShuffle(
        {"hash": "u8", "is_repeat": "?", **_POSITION_FIELDS}, n_buckets, _mark_repeats
    )
    repeat_shuffle = PacketShuffle(_POSITION_FIELDS, n_buckets)
    schema = arrow_schema(_RUNS_SCHEMA)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed_chunks = (
            _hash_windows(chunk, width, n_buckets) for chunk in iter_chunks(batches)
        )
        return window_shuffle.pack_all(map(_mark_repeats, hashed_chunks))

    def find_repeats(bucket: pa.Table) -> pa.Table:
        windows = _mark_repeats(window_shuffle.unpack(bucket))
        positions = {
            name: windows[name][windows["is_repeat"]] for name in _POSITION_FIELDS
        }
        return repeat_shuffle.pack(
            hash_to_bucket(mix64(positions["doc_id"]), n_buckets), **positions
        )

    def merge_into_runs(bucket: pa.Table) -> pa.Table:
        return pa.table(
            _group_runs_by_text(repeat_shuffle.unpack(bucket)), schema=schema
        )

    window_packets = texts.mapInArrow(hash_windows, PACKETS_SCHEMA)
    repeat_packets = window_shuffle.by_bucket(window_packets).applyInArrow(
        find_repeats, PACKETS_SCHEMA
    )
    return repeat_shuffle.by_bucket(repeat_packets).applyInArrow(
        merge_into_runs, _RUNS_SCHEMA
    )


def _hash_windows(chunk: pa.RecordBatch, width: int, n_buckets: int) -> Records:
    words = Words(chunk["text"])
    word_hashes = words.hashes()
    rows, starts = words.windows(width)
    return {
        "bucket": hash_to_bucket(
            rolling_hashes(word_hashes, width, BUCKET_HASH_BASE)[starts], n_buckets
        ),
        "hash": rolling_hashes(word_hashes, width)[starts],
        "is_repeat": np.zeros(len(rows), bool),
        "doc_id": chunk["doc_id"].to_numpy()[rows],
        "variant": chunk["variant"].to_numpy()[rows],
        "start": starts - words.bounds[rows],
    }


def _mark_repeats(seen: Records) -> Records:
    """Mark the windows that also occur with a smaller `doc_id` in these records.

    No other record can undo a mark, so a marked window has its hash cleared and is rebucketed.
    This limits skew: only one copy of a widely shared passage is still shuffled by hash.
    """
    unmarked = np.flatnonzero(~seen["is_repeat"])
    candidates = unmarked[duplicate_indices(seen["hash"][unmarked])]
    sort_keys = ("hash", "bucket", "doc_id", "variant")
    candidates = candidates[
        np.lexsort([seen[name][candidates] for name in reversed(sort_keys)])
    ]
    hashes, buckets, doc_ids, variants = (seen[name][candidates] for name in sort_keys)
    is_group_start = run_start_mask(hashes, buckets)
    repeats = candidates[
        doc_ids > doc_ids[is_group_start][np.cumsum(is_group_start) - 1]
    ]
    if len(repeats):
        low = seen["bucket"].min()
        high = seen["bucket"].max()
        seen["bucket"][repeats] = low + hash_to_bucket(
            mix64(seen["doc_id"][repeats]), high - low + 1
        )
        seen["is_repeat"][repeats], seen["hash"][repeats] = True, 0

    keep_mask = np.ones(len(seen["hash"]), bool)
    keep_mask[candidates] = run_start_mask(hashes, buckets, doc_ids, variants)
    return {name: values[keep_mask] for name, values in seen.items()}


def _group_runs_by_text(positions: Records) -> list:
    order = np.lexsort([positions[name] for name in reversed(_POSITION_FIELDS)])
    doc_ids, variants, starts = (
        positions[name][order].astype(np.int64) for name in _POSITION_FIELDS
    )
    is_run_start = run_start_mask(doc_ids, variants, starts - np.arange(len(starts)))
    runs = [starts[is_run_start], starts[np.roll(is_run_start, -1)] + 1]
    doc_ids = doc_ids[is_run_start]
    variants = variants[is_run_start]
    offsets = np.flatnonzero(run_start_mask(doc_ids, variants))
    runs_by_text = pa.ListArray.from_arrays(
        np.append(offsets, len(doc_ids)),
        pa.StructArray.from_arrays(runs, ["start", "end"]),
    )
    return [doc_ids[offsets], variants[offsets], runs_by_text]


def _remove_spans(chunk: pa.RecordBatch, width: int) -> dict:
    words = Words(chunk["text"])
    run_starts, run_ends = words.positions(chunk["runs"])
    marked_starts = concat_ranges(run_starts, run_ends - run_starts)
    rows, starts = words.windows(width)
    has_runs = chunk["runs"].is_valid().to_numpy(zero_copy_only=False)[rows]
    rows, starts = rows[has_runs], starts[has_runs]

    # Expand each marked window to all of its occurrences in the same text.
    hashes = rolling_hashes(words.hashes(), width)
    marked_keys = np.sort(hashes[marked_starts] + mix64(words.text_of(marked_starts)))
    keys = hashes[starts] + mix64(rows)
    match_starts = starts[
        marked_keys.take(np.searchsorted(marked_keys, keys), mode="clip") == keys
    ]
    removal_mask = interval_mask(match_starts, match_starts + width, len(words))
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(removal_mask, words.bounds),
        "removed_spans": words.spans(removal_mask),
        "clean_text": words.without(removal_mask),
    }
