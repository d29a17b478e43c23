"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)

# Splitting rules as byte-to-class lookup tables. A word is a run of bytes of one nonzero class.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(map(sum, zip(NON_WHITESPACE, ALPHANUMERIC)))

# Half-open ranges of word indices within a text.
SPANS_TYPE = "array<struct<start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices between consecutive offsets as a zero-copy Arrow string array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def sliding_int_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a strided view of the integer at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data) + 1, dtype, data + bytes(8), strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading eight-byte blocks."""
    blocks = sliding_int_view(data, "<u8")
    lengths = ends - starts
    hashes = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
    long_indices = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_indices] - 1) // 8
    slice_ids = np.repeat(long_indices, n_tail_blocks)
    offsets = 8 * concat_ranges(np.ones_like(long_indices), n_tail_blocks)
    tail_blocks = (
        blocks[starts[slice_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
    )
    tail_blocks += offsets.view(np.uint64) * GOLDEN_RATIO_64
    hashes[long_indices] += segment_sums(
        mix64(tail_blocks), lengths_to_offsets(n_tail_blocks), np.uint64
    )
    return mix64(hashes)


def rolling_hashes(
    hashes: np.ndarray, width: int, base: int = 0xD1342543DE82EF95
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each sliding window of `width` values, modulo 2**64.

    Each hash is a difference of two prefix sums, so its cost doesn't depend on `width`. `base` must
    be odd so that it has a modular inverse.
    """
    n_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(n_windows, pow(base, -1, 2**64), np.uint64))
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers


class Words:
    """The words of a batch of texts, indexed across the whole batch. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has `counts[t]` words starting at index
    `bounds[t]`. If `lower` is set, ASCII letters are lowercased in `data`.
    """

    def __init__(
        self,
        texts: pa.Array,
        class_table: bytes = NON_WHITESPACE,
        *,
        lower: bool = False
    ):
        self._original, self.byte_bounds = flatten(texts)
        self.data = self._original.lower() if lower else self._original
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.empty(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.byte_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[offsets[:-1]] > 0)
        self.starts = offsets[word_runs]
        self.ends = offsets[1:][word_runs]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their vocabulary indices and the vocabulary."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        encoded = (
            split_at_offsets(self.data, offsets)
            .take(2 * np.arange(len(self)))
            .dictionary_encode()
        )
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `width`-word window within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return lengths_to_segment_ids(n_windows), concat_ranges(
            self.bounds[:-1], n_windows
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's maximal runs of words selected by `mask`, as `SPANS_TYPE`."""
        text_indices, starts, ends = self._runs(mask)
        relative_bounds = [
            starts - self.bounds[text_indices],
            ends - self.bounds[text_indices],
        ]
        runs = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        return to_list_array(text_indices, runs, len(self.counts))

    def positions(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text `SPANS_TYPE` spans to batch-wide start and end word indices."""
        base_offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = spans.flatten().flatten()
        return base_offsets + starts.to_numpy(), base_offsets + ends.to_numpy()

    def without(self, mask: np.ndarray) -> pa.Array:
        """Remove masked words and their trailing separators. Return null for unchanged texts."""
        text_indices, starts, ends = self._runs(mask)
        next_starts = np.append(self.starts, len(self.data))[ends]
        drop_starts = self.starts[starts]
        drop_ends = np.minimum(next_starts, self.byte_bounds[text_indices + 1])
        keep_bounds = np.concatenate(
            [[0], np.column_stack([drop_starts, drop_ends]).ravel(), [len(self.data)]]
        )
        kept_bytes = b"".join(
            self._original[start:end]
            for start, end in keep_bounds.reshape(-1, 2).tolist()
        )
        n_dropped_bytes = np.bincount(
            text_indices, drop_ends - drop_starts, len(self.counts)
        ).astype(np.int64)
        filtered_texts = split_at_offsets(
            kept_bytes, self.byte_bounds - lengths_to_offsets(n_dropped_bytes)
        )
        return pc.if_else(n_dropped_bytes > 0, filtered_texts, None)

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return (
            self.text_of(starts),
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )
