"""Benchmark decontamination with an FM-index per training shard.

Each task indexes its documents one shard at a time, backward-searches the benchmark's phrases,
locates their occurrences and merges them into removal spans. Words are compared exactly, not by
hash, and the corpus is never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    array_union,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from aislewatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    interval_mask,
    distinct,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from aislewatch.llm.batches import (
    MEGABYTE,
    with_arrow_columns,
    estimate_text_bytes,
    unique_column_name,
)
from aislewatch.llm.fm_index import FmIndex
from aislewatch.llm.shipping import PickleByValue
from aislewatch.llm.words import ALPHANUMERIC, SPANS_TYPE, Words
from aislewatch.primitives.staging import materialize

END_OF_DOCUMENT = 1
FIRST_WORD_ID = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    phrase_words: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = 2 * MEGABYTE,
    block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Find the passages of `docs` that match `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase
    is an n-gram of `phrase_words` words from an item, or the whole item if shorter. Adds `n_words`,
    `n_hit` (matched word count), `hit_spans` (matched word ranges), `clean_text` (the text with
    matches removed), the matched `item_ids` (sorted, as strings) and `contaminated`: true if there
    are matches and they cover at least `min_hit_percent` of the words.

    The benchmark is broadcast in blocks of about `block_bytes`, with one pass over `docs` each.

    Null and empty texts in either input have no words, and long texts are not truncated. Rows of
    `docs` are processed independently, regardless of `doc_id`. `item_ids` is deduplicated; items
    with a null `item_id` still match but are not listed.
    """
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    n_blocks = max(
        math.ceil(items.agg(estimate_text_bytes()).first()[0] / block_bytes), 1
    )
    item_block = pmod(xxhash64("item_id", "text"), lit(n_blocks))

    result = docs.withColumns(
        {
            "hit_spans": lit(None).cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for block in range(n_blocks):
        phrases = Phrases(
            items.filter(item_block == block).distinct().toArrow(), phrase_words
        )
        # Materialize earlier passes so a worker doesn't hold several blocks in memory at once.
        result = _search_block(
            materialize(result) if block else result, phrases, shard_bytes
        )
    n_hit = col("n_hit")
    return result.withColumns(
        {
            "item_ids": array_sort("item_ids"),
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * col("n_words")),
        }
    )


class Phrases(PickleByValue):
    """Benchmark n-grams, each a slice `words[start:start + length]` of `vocabulary` indices."""

    def __init__(self, items: pa.Table, phrase_words: int):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        n_phrases = np.maximum(words.counts - phrase_words + 1, words.counts > 0)
        self.item_ids = items["item_id"].combine_chunks()
        self.words, self.vocabulary = words.numbered()
        self.items = lengths_to_segment_ids(n_phrases)
        self.starts = concat_ranges(words.bounds[:-1], n_phrases)
        self.lengths = np.minimum(words.counts, phrase_words)[self.items]


def _search_block(docs: DataFrame, phrases: Phrases, shard_bytes: int) -> DataFrame:
    broadcast_phrases = docs.sparkSession.sparkContext.broadcast(phrases)
    previous_ids_col = unique_column_name(docs, "earlier_ids")
    annotated = with_arrow_columns(
        docs.withColumnRenamed("item_ids", previous_ids_col),
        f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, clean_text string",
        lambda shard: _search_shard(shard, broadcast_phrases.value),
        inputs={"earlier_spans": col("hit_spans")},
        chunk_bytes=shard_bytes,
    )
    all_ids = array_union(previous_ids_col, array_compact("item_ids"))
    return annotated.withColumn("item_ids", all_ids).drop(previous_ids_col)


def _search_shard(shard: pa.RecordBatch, phrases: Phrases) -> dict:
    words = Words(shard["text"], ALPHANUMERIC, lower=True)
    word_ids, vocabulary = words.numbered()
    index = FmIndex(
        np.insert(word_ids + FIRST_WORD_ID, words.bounds[1:], END_OF_DOCUMENT)
    )
    matched, first_rows, n_rows = _find_matching_phrases(index, vocabulary, phrases)

    # Deduplicate phrases shared by several items so their occurrences are located only once.
    lengths = phrases.lengths[matched]
    _, unique_idx, inverse = np.unique(
        first_rows << 32 | lengths, return_index=True, return_inverse=True
    )
    positions = index.locate(concat_ranges(first_rows[unique_idx], n_rows[unique_idx]))
    phrase_ids = lengths_to_segment_ids(n_rows[unique_idx])
    text_idx = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    starts = positions - text_idx

    hit_mask = interval_mask(
        starts, starts + lengths[unique_idx][phrase_ids], len(words)
    )
    if shard["earlier_spans"].null_count < len(shard):
        hit_mask |= interval_mask(*words.positions(shard["earlier_spans"]), len(words))
    hit_texts, hit_items = _match_texts_to_items(
        phrase_ids, text_idx, inverse, phrases.items[matched]
    )
    return {
        "n_words": words.counts,
        "n_hit": segment_sums(hit_mask, words.bounds),
        "hit_spans": words.spans(hit_mask),
        "item_ids": to_list_array(
            hit_texts, phrases.item_ids.take(hit_items), len(shard)
        ),
        "clean_text": words.without(hit_mask),
    }


def _find_matching_phrases(
    index: FmIndex, vocabulary: pa.Array, phrases: Phrases
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, first FM-index rows and row counts of the phrases found in the shard."""
    word_ids = (
        pc.index_in(phrases.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.words]
    )
    n_unknown = lengths_to_offsets(word_ids < 0)
    starts, lengths = phrases.starts, phrases.lengths
    in_vocab = np.flatnonzero(n_unknown[starts + lengths] == n_unknown[starts])
    first_rows, n_rows = index.search(
        word_ids + FIRST_WORD_ID, starts[in_vocab], lengths[in_vocab]
    )
    return in_vocab[n_rows > 0], first_rows[n_rows > 0], n_rows[n_rows > 0]


def _match_texts_to_items(
    text_phrases: np.ndarray,
    text_idx: np.ndarray,
    item_phrases: np.ndarray,
    item_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join texts to items on phrase id and return the distinct index pairs, sorted by text."""
    occurrences = distinct(text_phrases << 32 | text_idx)
    starts = np.searchsorted(occurrences, item_phrases << 32)
    n_texts = np.searchsorted(occurrences, item_phrases + 1 << 32) - starts
    matched_texts = occurrences[concat_ranges(starts, n_texts)] % 2**32
    return np.divmod(
        distinct(matched_texts << 32 | np.repeat(item_idx, n_texts)), 2**32
    )
