"""Incremental token counting: update counts after edits without retokenizing the whole document.

Each document has a segment tree. A leaf covers a short run of pre-token segments, and every node
stores its subtree's character and token counts. An edit locates its leaves by character count,
re-encodes them and updates their ancestors; the root holds the document total.
"""

import math
import zlib
from array import array
from collections.abc import Sequence
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from aislewatch.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from aislewatch.llm.batches import with_arrow_columns
from aislewatch.llm.tokens import SegmentEncoder, Segments, broadcast_encoder

EDITS_TYPE = "array<struct<start: long, n_deleted: long, inserted: string>>"
SEGMENTS_PER_LEAF = 16


def count_tokens(
    docs: DataFrame,
    *,
    edits: Column | None = None,
    trees: Column | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply each row's `edits` to its `text` and count its tokens, excluding special tokens.

    Adds `n_tokens_before`, `n_tokens`, `n_reencoded_chars` (cost of the edits) and `token_tree`.
    Persist the tree with the text and pass it as `trees` on the next run. A row is then fully
    tokenized only if its tree is null or was built for a different text or tokenizer.

    `edits` has type `EDITS_TYPE`. Edits apply in order, each to the result of the previous one, and
    use zero-based code point offsets. Out-of-range positions are clamped. An edit that is null or
    has a null `start` is skipped; a null `n_deleted` or `inserted` deletes or inserts nothing. A
    null text is treated as empty, and stays null unless something is inserted. Rows are processed
    independently, so duplicate rows give duplicate results. Texts may have any length.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    return with_arrow_columns(
        docs,
        "text string, n_tokens_before long, n_tokens long, n_reencoded_chars long, "
        "token_tree binary",
        lambda chunk: _edit_and_count(chunk, encoder.value),
        inputs={
            "edits": (lit(None) if edits is None else edits).cast(EDITS_TYPE),
            "tree": (lit(None) if trees is None else trees).cast("binary"),
        },
    )


class TokenTree:
    """Segment tree of character and token counts.

    Nodes are stored in heap order: the root is 1, and node `i` has children `2i` and `2i + 1`.
    """

    def __init__(self, chars: array, tokens: array):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaf_chars: Sequence[int], leaf_tokens: Sequence[int]) -> "TokenTree":
        return cls(_build_sum_tree(leaf_chars), _build_sum_tree(leaf_tokens))

    @classmethod
    def load(cls, serialized: bytes, checksum: int) -> "TokenTree | None":
        """Deserialize a tree, or return None on a checksum mismatch."""
        if serialized[:4] != array("I", [checksum]).tobytes():
            return None
        middle = len(serialized) // 2
        return cls(array("I", serialized[:middle]), array("I", serialized[middle:]))

    def dump(self, checksum: int) -> bytes:
        self.chars[0] = checksum
        return self.chars.tobytes() + self.tokens.tobytes()

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def around(self, start: int, end: int) -> tuple[range, slice]:
        """Return the leaves affected by editing characters `start` to `end`, and their text slice.

        A segment boundary depends on the characters on both sides of it. The range is extended by
        one character in each direction so that the region's ends remain segment boundaries.
        """
        first, region_start = self._leaf_at(start - 1)
        last, last_start = self._leaf_at(end)
        return range(first, last + 1), slice(
            region_start, last_start + self.chars[last]
        )

    def replace(self, leaves: range, chars: list[int], tokens: list[int]) -> None:
        """Distribute segments across `leaves`. On overflow, rebuild the tree from the leaf sums."""
        if len(chars) <= 2 * SEGMENTS_PER_LEAF * len(leaves):
            _update_sum_tree(self.chars, leaves.start, _leaf_sums(chars, len(leaves)))
            _update_sum_tree(self.tokens, leaves.start, _leaf_sums(tokens, len(leaves)))
            return
        n_leaves = math.ceil(len(chars) / SEGMENTS_PER_LEAF)
        left = [n for n in range(len(self.chars) // 2, leaves.start) if self.chars[n]]
        right = [n for n in range(leaves.stop, len(self.chars)) if self.chars[n]]
        for heap, values in ((self.chars, chars), (self.tokens, tokens)):
            before = [heap[n] for n in left]
            after = [heap[n] for n in right]
            heap[:] = _build_sum_tree(before + _leaf_sums(values, n_leaves) + after)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position` (clamped to the text) and its start offset."""
        chars, node, start = self.chars, 1, 0
        position = min(max(position, 0), chars[1] - 1)
        while 2 * node < len(chars):
            node *= 2
            if position >= start + chars[node]:
                start += chars[node]
                node += 1
        return node, start


def _leaf_sums(values: list[int], n_leaves: int) -> list[int]:
    step = math.ceil(len(values) / n_leaves)
    return [sum(values[n * step : (n + 1) * step]) for n in range(n_leaves)]


def _build_sum_tree(leaves: Sequence[int]) -> array:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    heap = level = [*leaves, *[0] * (width - len(leaves))]
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        heap = level + heap
    return array("I", [0, *heap])


def _update_sum_tree(heap: array, first_leaf: int, leaves: list[int]) -> None:
    for node, value in enumerate(leaves, first_leaf):
        delta = value - heap[node]
        while node and delta:
            heap[node] += delta
            node //= 2


def _build_trees(texts: pa.Array, encoder: SegmentEncoder) -> list[TokenTree]:
    segments = Segments(texts, encoder)
    n_leaves = -(-np.diff(segments.bounds) // SEGMENTS_PER_LEAF)
    local_offsets = SEGMENTS_PER_LEAF * concat_ranges(np.zeros_like(n_leaves), n_leaves)
    offsets = np.append(
        np.repeat(segments.bounds[:-1], n_leaves) + local_offsets, segments.bounds[-1]
    )
    chars = segment_sums(pc.utf8_length(segments.texts).to_numpy(), offsets).tolist()
    tokens = segment_sums(segments.n_tokens, offsets).tolist()
    bounds = lengths_to_offsets(n_leaves).tolist()
    return [
        TokenTree.over(chars[lo:hi], tokens[lo:hi])
        for lo, hi in zip(bounds, bounds[1:])
    ]


def _edit_and_count(chunk: pa.RecordBatch, encoder: SegmentEncoder) -> dict:
    def checksum(text: str | None) -> int:
        return zlib.crc32((text or "").encode(), encoder.checksum)

    texts = chunk["text"].to_pylist()
    trees = [
        TokenTree.load(serialized, checksum(text)) if serialized else None
        for serialized, text in zip(chunk["tree"].to_pylist(), texts)
    ]
    if missing := [row for row, tree in enumerate(trees) if tree is None]:
        for row, tree in zip(
            missing, _build_trees(chunk["text"].take(missing), encoder)
        ):
            trees[row] = tree

    n_tokens_before = [tree.n_tokens for tree in trees]
    n_reencoded = [0] * len(texts)
    for edits in _batch_edits(chunk["edits"].to_pylist()):
        leaf_ranges, regions = [], []
        for row, edit in edits.items():
            text, inserted = texts[row] or "", edit["inserted"] or ""
            start = min(max(edit["start"], 0), len(text))
            end = min(start + max(edit["n_deleted"] or 0, 0), len(text))
            leaves, region = trees[row].around(start, end)
            leaf_ranges.append(leaves)
            regions.append(
                text[region.start : start] + inserted + text[end : region.stop]
            )
            n_reencoded[row] += len(regions[-1])
            if inserted or end > start:
                texts[row] = text[:start] + inserted + text[end:]
        segments = Segments(pa.array(regions), encoder)
        chars = pc.utf8_length(segments.texts).to_pylist()
        tokens = segments.n_tokens.tolist()
        for row, leaves, lo, hi in zip(
            edits, leaf_ranges, segments.bounds, segments.bounds[1:]
        ):
            trees[row].replace(leaves, chars[lo:hi], tokens[lo:hi])
    return {
        "text": texts,
        "n_tokens_before": n_tokens_before,
        "n_tokens": [tree.n_tokens for tree in trees],
        "n_reencoded_chars": n_reencoded,
        "token_tree": [tree.dump(checksum(text)) for tree, text in zip(trees, texts)],
    }


def _batch_edits(edits_by_row: list[list[dict] | None]) -> list[dict[int, dict]]:
    """Group every row's n-th valid edit into batch n, so each batch is encoded in one call."""
    batches: list[dict[int, dict]] = []
    for row, edits in enumerate(edits_by_row):
        valid_edits = [
            edit for edit in edits or () if edit and edit["start"] is not None
        ]
        batches += [{} for _ in range(len(batches), len(valid_edits))]
        for batch, edit in zip(batches, valid_edits):
            batch[row] = edit
    return batches
