"""Shingle sets, MinHash signatures and odd sketches (Mitzenmacher et al., 2014).

An odd sketch of a set is a bitmap in which each element flips one bit. Shared elements cancel in
the XOR of two sketches, so its population count reflects only the symmetric difference. That makes
it most precise at high similarities.
"""

import math

import numpy as np
import pyarrow as pa

from aislewatch.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    hash_to_bucket,
    segment_sums,
)
from aislewatch.llm.words import Words, rolling_hashes


class ShingleSets:
    """The distinct word shingles of each text `t`, as sorted 64-bit hashes at offset `bounds[t]`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields
    a single shingle of all its words, and a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(texts, lower=True)
        padded_bounds = lengths_to_offsets(np.maximum(words.counts, shingle_words))
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
        n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        hashes = mix64(
            rolling_hashes(padded, shingle_words)[
                concat_ranges(padded_bounds[:-1], n_shingles)
            ]
        )
        bounds = lengths_to_offsets(n_shingles)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes, lengths_to_segment_ids(n_shingles))
        self.hashes = hashes[distinct_mask]
        self.sizes = segment_sums(distinct_mask, bounds)
        self.bounds = lengths_to_offsets(self.sizes)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hash sums per text. Equal sets have equal fingerprints."""
        hash_arrays = (self.hashes, mix64(self.hashes))
        return np.column_stack(
            [segment_sums(hashes, self.bounds, np.uint64) for hashes in hash_arrays]
        )

    def minhashes(self, n_samples: int) -> np.ndarray:
        """Return each text's MinHash signature: `n_samples` minima, each hashed with its seed."""
        seeds = mix64(np.arange(n_samples))
        multipliers = (seeds >> 32).astype(np.uint32) | 1
        addends = seeds.astype(np.uint32)
        hashes32 = self.hashes.astype(np.uint32)
        permuted = np.empty_like(hashes32)
        non_empty = np.flatnonzero(self.sizes)
        offsets = self.bounds[non_empty]
        minima = np.zeros((n_samples, len(self.sizes)), np.uint64)
        for sample, (multiplier, addend) in enumerate(zip(multipliers, addends)):
            np.multiply(hashes32, multiplier, out=permuted)
            permuted += addend
            minima[sample, non_empty] = np.minimum.reduceat(permuted, offsets)
        return mix64(np.ascontiguousarray(minima.T) + seeds)


def odd_sketches(elements: np.ndarray, sizes: np.ndarray, n_bits: int) -> np.ndarray:
    """Build odd sketches from concatenated hash sets, one row of `n_bits / 64` integers per set."""
    bit_indices = n_bits * lengths_to_segment_ids(sizes) + hash_to_bucket(
        elements, n_bits
    )
    parities = (
        np.bincount(bit_indices, minlength=n_bits * len(sizes)).astype(np.uint8) & 1
    )
    return np.packbits(parities).view(np.int64).reshape(len(sizes), -1)


def expected_odd_bits(similarity: float, n_samples: int, n_bits: int) -> float:
    """Return the expected Hamming distance of two MinHash odd sketches at a Jaccard similarity."""
    symmetric_diff_size = 2 * n_samples * (1 - similarity)
    return n_bits / 2 * (1 - math.exp(-2 * symmetric_diff_size / n_bits))
