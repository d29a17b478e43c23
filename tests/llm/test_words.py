import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewatch.llm.batches import iter_chunks
from aislewatch.llm.packets import PACKETS_SCHEMA, PacketShuffle
from aislewatch.llm.words import ALPHANUMERIC, Words, rolling_hashes
from tests.llm.corpus import lowercase_ascii, split_words

TEXTS = st.lists(
    st.none() | st.text("aB é\n\t\0.-日", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words(pa.array([None, *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS)
def test_alphanumeric_words_round_trip_through_dictionary_encoding(texts):
    word_ids, vocabulary = Words(
        pa.array(texts, pa.string()), ALPHANUMERIC, lower=True
    ).numbered()
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = [
        word for text in texts for word in re.findall(pattern, lowercase_ascii(text))
    ]
    assert vocabulary.take(word_ids).to_pylist() == expected


@settings(deadline=None)
@given(TEXTS, st.randoms())
def test_removes_only_masked_words(texts, rng):
    words = Words(pa.array(texts, pa.string()))
    mask = np.array([rng.random() < 0.4 for _ in range(len(words))], bool)
    results = zip(
        texts, words.bounds, words.without(mask).to_pylist(), words.spans(mask)
    )
    for text, word_offset, clean_text, spans in results:
        removed_positions = [
            n for n in range(len(split_words(text))) if mask[word_offset + n]
        ]
        assert [
            n for span in spans.as_py() for n in range(span["start"], span["end"])
        ] == removed_positions
        expected_words = [
            word
            for n, word in enumerate(split_words(text))
            if n not in removed_positions
        ]
        assert (
            split_words(clean_text) == expected_words
            if removed_positions
            else clean_text is None
        )


def test_rolling_hash_depends_on_window_content_not_position():
    hashes = rolling_hashes(
        np.array([5, 6, 7, 9, 5, 6, 7, 6, 5], np.uint64), 3
    ).tolist()
    assert hashes[0] == hashes[4] and len(set(hashes)) == 6
    assert len(rolling_hashes(np.array([1, 2], np.uint64), 3)) == 0


def test_chunks_are_bounded_but_never_split_a_text():
    batch = pa.record_batch({"text": ["a" * 5000, None, "", "b" * 300, "c" * 300, "d"]})
    assert [len(chunk) for chunk in iter_chunks([batch], 1200)] == [1, 3, 2]


@pytest.mark.parametrize("fan_out", [3, 8192])
def test_shuffle_routes_every_record_to_its_bucket_regardless_of_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr("aislewatch.llm.packets.FAN_OUT", fan_out)
    shuffle = PacketShuffle({"value": "i8"}, n_buckets=20)

    def pack_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield from shuffle.pack(values % 20, value=-values).to_batches()

    def unpack_bucket(bucket):
        return pa.table({"ids": [np.sort(-shuffle.unpack(bucket)["value"])]})

    packets_df = spark.range(0, 1000, numPartitions=2).mapInArrow(
        pack_batches, PACKETS_SCHEMA
    )
    bucket_rows = (
        shuffle.by_bucket(packets_df)
        .applyInArrow(unpack_bucket, "ids array<long>")
        .collect()
    )
    assert sorted(row.ids for row in bucket_rows) == [
        list(range(n, 1000, 20)) for n in range(20)
    ]
