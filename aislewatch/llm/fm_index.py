"""An FM-index over integer symbols (Ferragina and Manzini, 2000), queried in batches."""

import numpy as np

from aislewatch.llm.arrays import lengths_to_offsets, run_start_mask


class BitVector:
    """A packed bit vector that stores a cumulative popcount every 64 bits for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix layout).

    Each level stably partitions the symbols by one bit, least significant first, so the leaves are
    sorted. Descending from a position with a symbol therefore yields the number of smaller symbols
    plus the symbol's rank before that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for depth in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << depth) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to sorted ranks using `symbols`, by default those at the positions."""
        for depth, level in enumerate(self._levels):
            goes_right = (
                level.at(positions) if symbols is None else symbols >> depth & 1
            )
            n_ones = level.rank(positions)
            positions = np.where(goes_right, level.n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """A phrase index over positive symbols that samples every `sample_every`-th text position."""

    def __init__(self, text: np.ndarray, sample_every: int = 16):
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._n_rows = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count of each phrase, using backward search.

        A phrase is `symbols[start:start + length]` and must only contain symbols from the text.
        """
        rows = np.tile([[0], [self._n_rows]], len(starts))
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
            preceding = symbols[starts[active] + lengths[active] - n_matched - 1]
            rows[:, active] = self._preceding.sorted_rank(rows[:, active], preceding)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, n_steps = np.arange(len(rows)), 0
        while len(pending):
            sampled = self._sampled.at(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + n_steps
            )
            pending = pending[~sampled]
            rows = self._preceding.sorted_rank(rows[~sampled])
            n_steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `text` must end with a unique 0 sentinel."""
    n = len(text)
    bits = max(int(text.max()).bit_length(), 8)
    prefix_len = 63 // bits
    padded = np.append(text, np.zeros(prefix_len, text.dtype))
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_len):
        keys = keys << bits | padded[offset : offset + n]

    order = np.empty(n, np.int64)
    ranks = np.empty(n, np.int64)
    slots = tied = np.arange(n)
    while len(tied):
        key_order = np.argsort(keys)
        order[slots] = tied = tied[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[tied] = np.maximum.accumulate(slots * is_run_start)
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = ranks[tied] * n + ranks[tied + prefix_len]
        prefix_len *= 2
    return order
