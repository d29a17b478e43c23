"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number
of distinct n-grams of one to four bytes that two lower-cased texts share, normalised by each text's
distinct n-gram count. The Nyström method represents a text by its kernel values against a few
landmark texts, and a one-vs-rest ridge regression is fitted for each language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from aislewatch.llm.arrays import distinct, lengths_to_segment_ids, run_start_mask
from aislewatch.llm.batches import MEGABYTE, with_arrow_columns, iter_chunks
from aislewatch.llm.shipping import PickleByValue
from aislewatch.llm.words import sliding_int_view, flatten
from aislewatch.primitives.staging import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"

LONGEST_NGRAM = 4
N_LANDMARKS = 256
MAX_EXAMPLES = 20_000
MAX_TRAINING_TASKS = 16
RIDGE = 1e-3

# Shorter texts are preferred as landmarks, which keeps the model small.
LANDMARK_BYTES = 4096

# Keep chunks small: each builds a dense presence matrix of texts by n-grams.
CHUNK_BYTES = 128 * 1024

_NGRAM_BITS = 8 * LONGEST_NGRAM


class NgramSpectra:
    """The distinct n-grams of each text in a batch: `ngrams[i]` occurs in text `owners[i]`.

    N-grams are encoded as big-endian integers. NUL bytes are replaced with spaces, so n-grams of
    different lengths cannot collide.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
        # One sort covers all n-gram lengths, since the prefixes of sorted n-grams are also sorted.
        keys = reduce(
            lambda acc, x: distinct(np.append(acc, x)),
            _longest_ngrams(*flatten(padded)),
        )
        text_ids, ngrams = [], []
        for n_bits in range(_NGRAM_BITS, 0, -8):
            keys = keys[run_start_mask(keys)]
            valid_keys = keys[keys & 0xFF != 0]
            text_ids.append(valid_keys >> n_bits)
            ngrams.append((valid_keys & (1 << n_bits) - 1).astype(np.uint32))
            keys >>= 8
        self.owners = np.concatenate(text_ids)
        self.ngrams = np.concatenate(ngrams)
        self.norms = np.sqrt(
            np.maximum(np.bincount(self.owners, minlength=len(texts)), 1)
        )

    def presence(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised text-by-n-gram matrix and each column's index in `vocabulary`."""
        encoded = pa.array(self.ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        vocab_indices = np.minimum(
            np.searchsorted(vocabulary, unique_ngrams), len(vocabulary) - 1
        )
        in_vocab = vocabulary[vocab_indices] == unique_ngrams
        # Out-of-vocabulary n-grams map to row 0, which is dropped from the result.
        rows = (np.cumsum(in_vocab) * in_vocab)[encoded.indices.to_numpy()]
        matrix = np.zeros((in_vocab.sum() + 1, len(self.norms)), np.float32)
        matrix[rows, self.owners] = 1
        matrix /= self.norms.astype(np.float32)
        return matrix[1:].T, vocab_indices[in_vocab]


class Landmarks(PickleByValue):
    """A bit-packed n-gram presence matrix over the landmark texts' combined `vocabulary`."""

    def __init__(self, texts: pa.Array):
        spectra = NgramSpectra(texts)
        self.vocabulary = distinct(spectra.ngrams)
        self._norms = spectra.norms.astype(np.float32)
        self._bits = np.zeros(
            (len(self.vocabulary), math.ceil(len(texts) / 8)), np.uint8
        )
        byte_indices = (
            np.searchsorted(self.vocabulary, spectra.ngrams),
            spectra.owners // 8,
        )
        np.bitwise_or.at(
            self._bits, byte_indices, (128 >> spectra.owners % 8).astype(np.uint8)
        )

    def __len__(self) -> int:
        return len(self._norms)

    def presence(self, vocab_indices: np.ndarray) -> np.ndarray:
        """Return the normalised n-gram-by-landmark presence matrix for `vocab_indices`."""
        return (
            np.unpackbits(self._bits[vocab_indices], axis=1, count=len(self))
            / self._norms
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        presence, vocab_indices = NgramSpectra(texts).presence(self.vocabulary)
        return (presence @ self.presence(vocab_indices)).astype(float)


@dataclass(frozen=True)
class LanguageIdModel(PickleByValue):
    """A fitted language classifier with one weight per n-gram and language.

    `weights` is the landmark presence matrix times the regression coefficients. Precomputing this
    product gives the same scores without evaluating the kernel at prediction time.
    """

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray


def fit_language_id_model(
    docs: DataFrame, *, n_landmarks: int = N_LANDMARKS, max_examples: int = MAX_EXAMPLES
) -> LanguageIdModel:
    """Fit a model that predicts `lang` from the full `text`.

    Rows with a null language or no letters are ignored. Each language gets an equal quota of the
    landmarks and of a hash-based sample of about `max_examples` rows; a language with fewer rows
    than its quota uses them all.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(LETTER)).select(
        col("lang").cast("string"), "text", xxhash64("doc_id", "text").alias("draw")
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(n_landmarks + 1).collect()
    )
    if len(lang_counts) > n_landmarks:
        raise ValueError(f"there are more languages than the {n_landmarks} landmarks")
    languages = sorted(lang_counts)
    if not languages:
        return LanguageIdModel(
            [UNDETERMINED], np.zeros(1, np.uint32), np.zeros((1, 1), np.float32)
        )

    lang_count = lit([lang_counts[lang] for lang in languages])[col("label")]
    examples = labelled.withColumn(
        "label", array_position(lit(languages), col("lang")) - 1
    )
    sampled = examples.filter(
        pmod("draw", lang_count) < math.ceil(max_examples / len(languages))
    )
    # Use few partitions to limit the number of partial matrices that have to be summed.
    n_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism, MAX_TRAINING_TASKS
    )
    training_set = materialize(sampled.repartition(n_partitions))

    landmark_texts = _choose_landmarks(training_set, n_landmarks // len(languages))
    landmarks = Landmarks(landmark_texts)
    gram, correlations = _normal_equations(training_set, landmarks, len(languages))
    chunks = iter_chunks([pa.record_batch({"text": landmark_texts})], CHUNK_BYTES)
    landmark_kernel = np.vstack([landmarks.kernel(chunk["text"]) for chunk in chunks])
    coefficients = np.linalg.lstsq(
        gram + RIDGE * landmark_kernel, correlations, rcond=1e-12
    )[0]
    vocab_indices = np.arange(len(landmarks.vocabulary))
    blocks = np.array_split(vocab_indices, math.ceil(len(vocab_indices) / 2**15))
    weights = np.vstack([landmarks.presence(block) @ coefficients for block in blocks])
    return LanguageIdModel(languages, landmarks.vocabulary, weights.astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, using the full `text` as the only input.

    The score is the top language's fraction of the positive regression outputs; ties are broken by
    language name, ascending. Null texts and texts without letters get `und` with score 0, as does
    every row if the model had no training data. Identical texts get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(chunk: pa.RecordBatch) -> dict:
        model = broadcast_model.value
        presence, vocab_indices = NgramSpectra(chunk["text"]).presence(model.vocabulary)
        outputs = (presence @ model.weights[vocab_indices]).astype(float)
        positive = np.maximum(outputs, 0)
        scores = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-12)
        has_letter = pc.match_substring_regex(chunk["text"], LETTER).fill_null(False)
        predictions = pa.array(model.languages).take(outputs.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, scores, 0.0),
        }

    return with_arrow_columns(
        docs, "lang_pred string, score double", predict, chunk_bytes=CHUNK_BYTES
    )


def _choose_landmarks(examples: DataFrame, n_per_language: int) -> pa.Array:
    sort_keys = greatest(octet_length("text"), lit(LANDMARK_BYTES)), "draw"
    rank = row_number().over(Window.partitionBy("label").orderBy(*sort_keys))
    selected = examples.withColumn("rank", rank).filter(col("rank") <= n_per_language)
    return pa.array(sorted({row["text"] for row in selected.collect()}))


def _longest_ngrams(data: bytes, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield sorted, distinct keys that pack a text index and a maximum-length n-gram.

    Data is processed one megabyte at a time to limit memory use on long texts. N-grams that run
    past the end of a text are zero-padded.
    """
    windows = sliding_int_view(data.replace(b"\0", b" "), ">u4")
    for start in range(0, len(data) + 1, MEGABYTE):
        clipped = np.clip(offsets, start, start + MEGABYTE)
        keys = (
            lengths_to_segment_ids(np.diff(clipped)) << _NGRAM_BITS
            | windows[start : clipped[-1]]
        )
        for n_bytes in range(1, LONGEST_NGRAM):
            tails = offsets - n_bytes - start
            keys[tails[(tails >= 0) & (tails < len(keys))]] &= (
                -1 << _NGRAM_BITS - 8 * n_bytes
            )
        yield distinct(keys)


def _normal_equations(
    examples: DataFrame, landmarks: Landmarks, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for the example-by-landmark kernel matrix K and one-hot labels Y."""
    broadcast_landmarks = examples.sparkSession.sparkContext.broadcast(landmarks)
    shape = len(landmarks), len(landmarks) + n_languages

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            kernel = broadcast_landmarks.value.kernel(chunk["text"])
            total += kernel.T @ np.hstack(
                [kernel, np.eye(n_languages)[chunk["label"].to_numpy()]]
            )
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    partials = examples.select("text", "label").mapInArrow(
        sum_partition, "cell long, value double"
    )
    cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.bincount(
        cells["cell"].to_numpy(), cells["value"].to_numpy(), math.prod(shape)
    )
    return np.hsplit(total.reshape(shape), [len(landmarks)])
