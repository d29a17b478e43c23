"""Surface-level text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aislewatch.llm.arrays import mix64, duplicate_indices, segment_sums
from aislewatch.llm.batches import with_arrow_columns
from aislewatch.llm.words import Words, hash_slices, rolling_hashes

REPEAT_WORDS = 3

# The characters that each statistic counts.
COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
STATISTICS = [
    "n_words",
    "word_chars",
    *COUNTED_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed on the full text; all are 0 if it is null or empty.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Lines are split
    on line feeds, ignoring blank lines; `n_dup_lines` counts duplicates of an earlier line.
    `n_repeat_words` counts the words covered by a trigram that occurs at least twice in the text.
    """
    return with_arrow_columns(
        docs, ", ".join(f"{name} long" for name in STATISTICS), _compute_statistics
    )


def _compute_statistics(chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"])
    n_whitespace = np.diff(words.byte_bounds) - segment_sums(
        words.ends - words.starts, words.bounds
    )
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(chunk["text"]).fill_null(0).to_numpy()
        - n_whitespace,
        **{
            name: _count_bytes(words, chars)
            for name, chars in COUNTED_CHARACTERS.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(words),
    }


def _count_bytes(words: Words, chars: str) -> np.ndarray:
    match_mask = words.data.translate(bytes(chr(byte) in chars for byte in range(256)))
    positions = np.flatnonzero(np.frombuffer(match_mask, bool))
    return np.diff(np.searchsorted(positions, words.byte_bounds))


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.sort(np.append(words.byte_bounds[:-1], newlines + 1))
    ends = np.sort(np.append(words.byte_bounds[1:], newlines))
    first_words = np.searchsorted(words.starts, starts)
    has_word = first_words < np.searchsorted(words.starts, ends)
    rows = words.text_of(first_words[has_word])
    keys = hash_slices(words.data, starts[has_word], ends[has_word]) + mix64(rows)
    _, unique_idx = np.unique(keys, return_index=True)
    n_texts = len(words.counts)
    return np.bincount(rows, minlength=n_texts), np.bincount(
        rows[unique_idx], minlength=n_texts
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    rows, starts = words.windows(REPEAT_WORDS)
    keys = rolling_hashes(words.hashes(), REPEAT_WORDS)[starts] + mix64(rows)
    repeat_mask = np.zeros(len(words), bool)
    repeat_mask[starts[duplicate_indices(keys), None] + np.arange(REPEAT_WORDS)] = True
    return segment_sums(repeat_mask, words.bounds)
