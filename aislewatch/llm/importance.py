"""Quality selection by importance resampling (Xie et al., "Data Selection via Importance
Resampling", 2023).

Two generative models over hashed unigrams and bigrams are fitted, one on target documents and one
on all raw text. A document's log weight is the log ratio of its probabilities under them. Adding
Gumbel noise and taking the top k samples k documents without replacement, in proportion to weight.

Tokens are runs of letters and digits, with A-Z lowercased, and runs of punctuation. A token equal
to the previous one is replaced by a special repeat token, so repetition is counted in one bucket
instead of being spread across thousands.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    xxhash64,
)

from aislewatch.functions.draws import DEFAULT_SEED, SeededRandom
from aislewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    lengths_to_segment_ids,
    hash_to_bucket,
    segment_sums,
)
from aislewatch.llm.batches import with_arrow_columns, iter_chunks
from aislewatch.llm.words import WORDS_AND_PUNCTUATION, Words
from aislewatch.primitives.quantiles import exact_quantiles
from aislewatch.primitives.staging import as_lookup, materialize

N_BUCKETS = 2**14
MAX_TARGET_DOCUMENTS = 500_000

# Additive smoothing: this pseudocount is added to each bucket's target count and to the count
# expected from raw text, so rare buckets have little influence.
PRIOR_COUNT = 8.0

# Weights of longer texts are normalized to this many tokens to keep them comparable.
PASSAGE_TOKENS = 128

# k is the number of documents whose weight is at most a factor of e**10 below this quantile of the
# target weights. Without the margin, that fraction of all target-like text would be dropped.
TARGET_QUANTILE = 0.01
LOG_WEIGHT_MARGIN = 10.0

_REPEAT_HASH = 0x2545F4914F6CDD1D


def select_by_importance(
    docs: DataFrame, targets: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit as in `fit_log_ratios`, then `resample` with k set to the number of target-like rows.

    A row is target-like if its log weight is at most `LOG_WEIGHT_MARGIN` below the
    `TARGET_QUANTILE` of the distinct texts in the target model. If there is no target text, all
    rows are kept.
    """
    target_ids = _sample_targets(targets, MAX_TARGET_DOCUMENTS)
    counts = _count_ngrams(docs, target_ids, N_BUCKETS)
    min_log_weight = (
        _target_weight_quantile(docs, target_ids, counts) - LOG_WEIGHT_MARGIN
    )
    return resample(docs, counts.log_ratios(), min_log_weight=min_log_weight, seed=seed)


def fit_log_ratios(
    docs: DataFrame,
    targets: DataFrame,
    *,
    n_buckets: int = N_BUCKETS,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    Both models count duplicate texts once. The raw model uses every text in `docs`. The target
    model uses those with a `doc_id` in `targets`, downsampled to at most `max_target_documents`.
    If there is no target text, all log ratios are zero.

    Texts are shuffled only if the hashes of duplicated texts are too numerous to broadcast.
    """
    return _count_ngrams(
        docs, _sample_targets(targets, max_target_documents), n_buckets
    ).log_ratios()


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `log_weight` and `sample_key` (the log weight plus Gumbel noise) to each row.

    Null and empty texts get a log weight of 0, and long texts are not truncated. The noise is
    derived from a hash of `doc_id` and the weight, so it is deterministic across runs.
    """

    def compute_log_weights(chunk: pa.RecordBatch) -> dict:
        words = Words(chunk["text"], WORDS_AND_PUNCTUATION, lower=True)
        unigrams, bigrams = _hashed_ngrams(words, len(log_ratios))
        return {
            "log_weight": _length_normalized_weights(
                log_ratios[unigrams] + log_ratios[bigrams], words
            )
        }

    gumbel = -log(
        -log(SeededRandom(seed, "doc_id", F.round("log_weight")).uniform("gumbel"))
    )
    weighted = with_arrow_columns(docs, "log_weight double", compute_log_weights)
    return weighted.withColumn("sample_key", col("log_weight") + gumbel)


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    k: int | None = None,
    min_log_weight: float = -LOG_WEIGHT_MARGIN,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply `compute_importance_weights` and flag the top `k` rows by `sample_key` as `kept`.

    `k` defaults to the number of rows with a `log_weight` of at least `min_log_weight`, which
    `select_by_importance` derives from the target texts. Duplicate rows get the same key, and all
    ties at the cutoff are kept. Texts are neither shuffled nor materialized, so weights are
    computed twice: once to find the cutoff and once to apply it.
    """
    weighted = compute_importance_weights(docs, log_ratios, seed)
    keys = materialize(weighted.select("log_weight", "sample_key"))
    n_rows, default_k = keys.agg(
        count("*"), count_if(keys.log_weight >= min_log_weight)
    ).first()
    return weighted.withColumn(
        "kept", _is_in_top_k(keys, default_k if k is None else k, n_rows)
    )


@dataclass(frozen=True)
class _BucketCounts:
    """N-gram counts per bucket over all distinct texts (`raw`) and distinct target texts."""

    raw: np.ndarray
    target: np.ndarray

    def log_ratios(self) -> np.ndarray:
        return self._log_ratios(self.raw, self.target, self.target.sum())

    def held_out_weights(self, words: Words) -> np.ndarray:
        """Return each target text's leave-one-out log weight, excluding it from the target counts.

        Including its own counts would inflate its weight relative to similar unseen text.
        """
        buckets = np.concatenate(_hashed_ngrams(words, len(self.raw)))
        text_idx = np.tile(lengths_to_segment_ids(words.counts), 2)
        _, _, pair_ids = factorize(text_idx * len(self.raw) + buckets)
        remaining_counts = self.target[buckets] - np.bincount(pair_ids)[pair_ids]
        remaining_totals = self.target.sum() - 2 * words.counts[text_idx]
        log_ratios = self._log_ratios(
            self.raw[buckets], remaining_counts, remaining_totals
        )
        return _length_normalized_weights(
            log_ratios[: len(words)] + log_ratios[len(words) :], words
        )

    def _log_ratios(
        self, raw: np.ndarray, target: np.ndarray, n_target: float | np.ndarray
    ) -> np.ndarray:
        # Subtract the occurrence being scored, which is itself included in the raw counts.
        expected = np.maximum(raw - 1, 0) * n_target / max(self.raw.sum(), 1)
        return np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def _sample_targets(targets: DataFrame, max_documents: int) -> DataFrame:
    ids = targets.select("doc_id").dropna()
    id_hash = xxhash64("doc_id")
    sampled_ids = ids.filter(pmod(id_hash, lit(max(ids.count(), 1))) < max_documents)
    return sampled_ids.distinct().orderBy(id_hash).limit(max_documents)


def _count_ngrams(
    docs: DataFrame, target_ids: DataFrame, n_buckets: int
) -> _BucketCounts:
    """Count n-grams per bucket, weighting rows by `1 / n_copies` so duplicate texts count once."""
    flagged = docs.select("doc_id", col("text").cast("string"), _text_hash()).join(
        broadcast(target_ids.withColumn("is_target", lit(True))), "doc_id", "left"
    )
    groups = flagged.groupBy("text_hash").agg(
        count("*").alias("n_copies"), F.max("is_target").alias("has_target")
    )
    weighted = flagged.join(
        as_lookup(groups.filter("n_copies > 1")), "text_hash", "left"
    ).select(
        "text",
        coalesce("has_target", "is_target").alias("is_target"),
        (1 / coalesce("n_copies", lit(1))).alias("share"),
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_buckets)
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"], WORDS_AND_PUNCTUATION, lower=True)
            is_target = chunk["is_target"].is_valid().to_numpy(zero_copy_only=False)
            bucket_offsets = np.repeat(n_buckets * is_target, words.counts)
            weights = np.repeat(chunk["share"].to_numpy(), words.counts)
            for buckets in _hashed_ngrams(words, n_buckets):
                counts += np.bincount(bucket_offsets + buckets, weights, len(counts))
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts[nonzero_idx]})

    partial_counts = weighted.mapInArrow(count_partition, "cell long, n double")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    # Each text's row weights sum to one, so rounding gives exact counts in any summation order.
    counts = np.rint(
        np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), 2 * n_buckets)
    )
    return _BucketCounts(
        raw=counts[:n_buckets] + counts[n_buckets:], target=counts[n_buckets:]
    )


def _target_weight_quantile(
    docs: DataFrame, target_ids: DataFrame, counts: _BucketCounts
) -> float:
    """Return the `TARGET_QUANTILE` of the distinct target texts' held-out weights, or 0 if none."""

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "value": counts.held_out_weights(
                Words(chunk["text"], WORDS_AND_PUNCTUATION, lower=True)
            )
        }

    texts = docs.select("doc_id", "text").join(broadcast(target_ids), "doc_id", "semi")
    weighted = with_arrow_columns(
        texts.select("text", _text_hash()), "value double", score_chunk
    )
    values = weighted.groupBy("text_hash").agg(F.min("value").alias("value"))
    values = materialize(values.select(lit(0).alias("corpus"), "value"))
    quantile_row = exact_quantiles(values, ["corpus"], {"low": TARGET_QUANTILE}).first()
    return quantile_row["low"] if quantile_row else 0.0


def _length_normalized_weights(log_ratios: np.ndarray, words: Words) -> np.ndarray:
    """Sum the token log ratios per text, normalizing longer texts to `PASSAGE_TOKENS` tokens."""
    return segment_sums(log_ratios, words.bounds, float) / np.maximum(
        words.counts / PASSAGE_TOKENS, 1
    )


def _is_in_top_k(keys: DataFrame, k: int, n_rows: int) -> Column:
    """Return a top-k predicate on `sample_key`, using a quantile cutoff to avoid a sort."""
    if not 0 < k < n_rows:
        return lit(k > 0)
    values = keys.select(lit(0).alias("corpus"), col("sample_key").alias("value"))
    # Place the cutoff midway between the k-th and (k + 1)-th largest keys.
    cutoff_quantile = (n_rows - k - 0.5) / (n_rows - 1)
    quantiles = exact_quantiles(values, ["corpus"], {"cutoff": cutoff_quantile})
    return col("sample_key") >= quantiles.first()["cutoff"]


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")


def _hashed_ngrams(words: Words, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and the bigram ending at each token."""

    def lag(tokens: np.ndarray) -> np.ndarray:
        shifted = np.roll(tokens, 1)
        shifted[words.bounds[:-1][words.counts > 0]] = 0
        return shifted

    tokens = words.hashes()
    tokens[tokens == lag(tokens)] = _REPEAT_HASH
    return hash_to_bucket(tokens, n_buckets), hash_to_bucket(
        lag(tokens) + tokens * GOLDEN_RATIO_64, n_buckets
    )
