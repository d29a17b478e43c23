import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewatch.llm.decontamination import find_contamination
from aislewatch.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    lowercase_ascii,
    generate_words,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def split_normalized_words(text: str | None) -> tuple:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=200), st.data())
def test_fm_index_locates_every_occurrence(text, data):
    terminated = [*text, 0]
    expected_order = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert suffix_array(np.array(terminated)).tolist() == expected_order

    phrase = data.draw(st.lists(st.sampled_from(text), min_size=1, max_size=5))
    index = FmIndex(np.array(text), sample_every=4)
    (first_row,), (n_rows,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [n for n in range(len(text)) if text[n : n + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first_row, first_row + n_rows))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3000, "block_bytes": 3000}])
def test_contamination_matches_brute_force_scan(spark, sizes):
    rng = random.Random(10)
    passages = [
        generate_words(rng, n) for n in (2, 12, 13, 14, 30, 40, 40, 40, 40, 40, 40)
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (11, " ".join(passages[5][3:20])),
        (12, None),
    ]
    items += [(13, "?!"), items[4], (None, "no id here"), (14, "la " * 20)]

    def generate_text() -> str:
        excerpt = rng.choice(passages)[
            rng.choice([0, 0, 5]) : rng.choice([12, 13, 25, 40])
        ]
        words = generate_words(rng, rng.choice([0, 3, 247])) + excerpt * rng.randrange(
            3
        )
        return "".join(
            rng.choice([word, word.title()]) + rng.choice(" -\n_") for word in words
        )

    halves = [" ".join(passages[2][:6]), " ".join(passages[2][6:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        "No ID here.",
        "la " * 5000,
        *(generate_text() for _ in range(120)),
    ]
    rows = [*enumerate(texts), (None, items[3][1]), (20, texts[20])]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "item_ids", "hit_spans", "earlier_ids"
    )
    results = find_contamination(
        docs, make_df(spark, BENCHMARK_SCHEMA, items), **sizes
    ).collect()

    phrases = {}
    for item_id, words in (
        (item_id, split_normalized_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 12, bool(words))):
            phrases.setdefault(words[start : start + 13], set()).add(item_id)
    assert len(results) == len(rows)
    for row in results:
        words, hits, item_ids = split_normalized_words(row.text), set(), set()
        for length in set(map(len, phrases)):
            for start in range(len(words) - length + 1):
                if matched_ids := phrases.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        assert (row.n_words, row.n_hit, row.earlier_ids) == (
            len(words),
            len(hits),
            "mine",
        )
        assert row.item_ids == sorted(map(str, item_ids))
        assert row.contaminated == (len(hits) > 0 and 20 * len(hits) >= len(words))
        assert [n for span in row.hit_spans for n in range(*span)] == sorted(hits)
        assert split_normalized_words(row.clean_text) == tuple(
            w for n, w in enumerate(words) if n not in hits
        )


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
    row = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_df(spark, BENCHMARK_SCHEMA, [])
    ).first()
    assert (row.n_words, row.item_ids, row.contaminated, row.clean_text) == (
        2,
        [],
        False,
        "a b",
    )
