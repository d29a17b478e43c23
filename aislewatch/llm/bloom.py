"""Log-frequency Bloom filter (Talbot and Osborne, 2007).

A key with count `c` is inserted once for each level from 1 to `1 + floor(log2(c))`. A lookup probes
successive levels until the first miss. The error is one-sided: levels are never underestimated, and
the false positive rate is about 0.5% per probe.
"""

from collections.abc import Iterator

import numpy as np

from aislewatch.llm.arrays import GOLDEN_RATIO_64, mix64, hash_to_bucket
from aislewatch.llm.shipping import PickleByValue

BITS_PER_ENTRY = 12
MAX_LEVEL = 63

# Concentrate each entry's bits in a few 64-bit cells, since each cell access costs a cache miss.
CELLS_PER_ENTRY = 2
BITS_PER_CELL = 4


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to log2 levels: 0 -> 0, 1 -> 1, 2..3 -> 2, 4..7 -> 3, and so on."""
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's minimum and maximum count."""
    all_levels = np.arange(MAX_LEVEL + 1)
    return np.sqrt(2.0 ** (all_levels - 1) * (2.0**all_levels - 1))[levels]


def build_block(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a serialized filter block sized to fit the given distinct keys and their counts."""
    levels = quantize_counts(counts)
    cells = np.zeros(levels.sum(dtype=np.int64) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for hashes, masks in _iter_probes(keys, level):
            np.bitwise_or.at(cells, hash_to_bucket(hashes, len(cells)), masks)
    return cells.tobytes()


class LogFrequencyFilter(PickleByValue):
    """A filter stored as concatenated blocks, partitioned by `hash_to_bucket(key, n_blocks)`."""

    def __init__(self, n_blocks: int):
        """Point every block at a single empty cell until `add_block` populates it."""
        self._bits = bytearray(8)
        self._first_cells = np.zeros(n_blocks, np.int64)
        self._n_cells = np.ones(n_blocks, np.int64)

    def add_block(self, number: int, bits: bytes) -> None:
        self._first_cells[number], self._n_cells[number] = (
            len(self._bits) // 8,
            len(bits) // 8,
        )
        self._bits += bits

    def levels(
        self, keys: np.ndarray, max_levels: np.ndarray | int = MAX_LEVEL
    ) -> np.ndarray:
        """Look up each key's level, stopping at its known upper bound in `max_levels`."""
        cells = np.frombuffer(self._bits, np.uint64)
        blocks = hash_to_bucket(keys, len(self._n_cells))
        first_cells = self._first_cells[blocks]
        n_cells = self._n_cells[blocks]
        max_levels = np.broadcast_to(max_levels, keys.shape)
        levels = np.zeros(len(keys), np.int64)
        active, level = np.flatnonzero(max_levels), 1
        while len(active):
            present = np.ones(len(active), bool)
            for hashes, masks in _iter_probes(keys[active], level):
                probed_cells = cells[
                    first_cells[active] + hash_to_bucket(hashes, n_cells[active])
                ]
                present &= probed_cells & masks == masks
            levels[active[present]] = level
            active = active[present & (max_levels[active] > level)]
            level = level + 1
        return levels


def _iter_probes(
    keys: np.ndarray, level: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cell-selection hashes and bit masks for each probe of `keys` at `level`."""
    hashes = keys ^ np.uint64(level * int(GOLDEN_RATIO_64) % 2**64)
    for _ in range(CELLS_PER_ENTRY):
        hashes = mix64(hashes)
        masks = np.zeros_like(hashes)
        for bit in range(BITS_PER_CELL):
            masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
        yield hashes, masks
