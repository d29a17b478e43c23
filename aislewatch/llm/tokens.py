"""Segment-level tokenization, cached so that a worker tokenizes each distinct word only once.

Text is split between a word and following whitespace, and between a letter and following sentence
punctuation. Tokenizers with a regex pre-tokenizer never merge across these boundaries, so a text's
token ids are the concatenation of its segments' token ids.
"""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aislewatch.llm.arrays import (
    lengths_to_offsets,
    factorize,
    concat_ranges,
    hash_to_bucket,
)
from aislewatch.llm.shipping import PickleByValue
from aislewatch.llm.words import flatten, hash_slices, split_at_offsets

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

# Each worker's cache uses at most 48 MB: 16 bytes per slot and 4 bytes per token id.
CACHE_SLOTS = 2**21
CACHE_IDS = 2**22
SEGMENTS_PER_CALL = 512

_PROBE_TEXT = "It's  a test,\n\n of 12 wörds in the\tmiddle.\r\nThe end!? "


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str | None) -> Broadcast:
    """Broadcast a `SegmentEncoder` for a `tokenizers` file. Workers reuse their copy across tasks."""
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    return spark.sparkContext.broadcast(SegmentEncoder(tokenizer_json))


def segment_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return each segment's start offset in the concatenated texts, plus the final end offset."""

    def byte_mask(charset: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in charset for byte in range(256))), bool
        )

    can_end_word = byte_mask(bytes(range(0x21, 0x100))).copy()
    # Never split after non-ASCII whitespace, whose second-to-last byte is always one of these.
    can_end_word[1:] &= ~byte_mask(b"\xc2\x80\x81\x9a")[:-1]
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = can_end_word[:-1] & byte_mask(b" \t\n\v\f\r")[1:]
    is_letter = byte_mask(bytes(byte for byte in range(0x80) if chr(byte).isalpha()))
    is_boundary[1:-1] |= is_letter[:-1] & byte_mask(b".,;:!?#$%&*")[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class SegmentEncoder(PickleByValue):
    """A tokenizer with a direct-mapped cache keyed by segment hash. Adds no special tokens."""

    def __init__(self, tokenizer_json: str):
        self.checksum = zlib.crc32(tokenizer_json.encode())
        self._definition = tokenizer_json
        self._tokenizer = None

    def encode(
        self, segments: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each segment."""
        if self._tokenizer is None:
            self._tokenizer = _load_tokenizer(self._definition)
            self._clear_cache()
        entries = self._slots[hash_to_bucket(hashes, len(self._slots))]
        is_cached = entries["hash"] == hashes
        lengths = entries["length"].astype(np.int64)
        new_ids, lengths[~is_cached] = _tokenize(
            self._tokenizer, segments.filter(~is_cached)
        )
        ids = np.empty(lengths.sum(), ID_TYPE)
        from_cache = np.repeat(is_cached, lengths)
        ids[from_cache] = self._ids[
            concat_ranges(entries["start"][is_cached], lengths[is_cached])
        ]
        ids[~from_cache] = new_ids
        self._remember(hashes[~is_cached], new_ids, lengths[~is_cached])
        return ids, lengths

    def _clear_cache(self) -> None:
        self._slots = np.zeros(
            CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._ids, self._n_ids = np.empty(CACHE_IDS, ID_TYPE), 0

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        if self._n_ids + len(ids) > len(self._ids):
            self._clear_cache()
            return
        starts = self._n_ids + lengths_to_offsets(lengths)[:-1]
        entries = np.rec.fromarrays([hashes, starts, lengths], self._slots.dtype)
        self._slots[hash_to_bucket(hashes, len(self._slots))] = entries
        self._ids[self._n_ids : self._n_ids + len(ids)] = ids
        self._n_ids += len(ids)


class Segments:
    """The tokenized segments of a batch of texts. Text `t` starts at segment `bounds[t]`."""

    def __init__(self, texts: pa.Array, encoder: SegmentEncoder):
        data, text_offsets = flatten(texts)
        offsets = segment_offsets(data, text_offsets)
        self.bounds = np.searchsorted(offsets, text_offsets)
        self.texts = split_at_offsets(data, offsets)
        hashes, unique_indices, self._kinds = factorize(
            hash_slices(data, offsets[:-1], offsets[1:])
        )
        self._ids, self._lengths = encoder.encode(
            self.texts.take(unique_indices), hashes
        )
        self.n_tokens = self._lengths[self._kinds]

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[self._kinds], self.n_tokens)
        ]
        return ids, lengths_to_offsets(self.n_tokens)[self.bounds]


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = _PROBE_TEXT.join(
        ["", *map(str, tokenizer.get_added_tokens_decoder().values()), ""]
    )
    data, offsets = flatten(pa.array([probe]))
    segmented_ids, _ = _tokenize(
        tokenizer, split_at_offsets(data, segment_offsets(data, offsets))
    )
    if segmented_ids.tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError("this tokenizer merges across the ends of words")
    return tokenizer


def _tokenize(
    tokenizer: Tokenizer, segments: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    texts = segments.to_numpy(zero_copy_only=False).tolist()
    ids, lengths = [], np.zeros(len(texts), np.int64)
    for start in range(0, len(texts), SEGMENTS_PER_CALL):
        batch = texts[start : start + SEGMENTS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        segment_indices = np.array(encoding.word_ids, np.int64)
        lengths[start : start + len(batch)] = np.bincount(
            segment_indices, minlength=len(batch)
        )
    return np.array(ids, ID_TYPE), lengths
