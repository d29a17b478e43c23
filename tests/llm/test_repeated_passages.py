import random

import pytest

from aislewatch.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
    split_words,
)


def get_word_ngrams(text: str | None, width: int) -> list[tuple]:
    words = tuple(split_words(text))
    return [words[start : start + width] for start in range(len(words) - width + 1)]


@pytest.mark.parametrize(
    ("width", "has_odd_ids", "fan_out"), [(50, False, 8192), (3, True, 8)]
)
def test_removals_match_brute_force_ngram_index(
    spark, monkeypatch, width, has_odd_ids, fan_out
):
    monkeypatch.setattr("aislewatch.llm.packets.FAN_OUT", fan_out)
    rng = random.Random(11)
    passages = [
        generate_words(rng, n)
        for n in (width - 1, width, width + 1, 3 * width, 3 * width)
    ]
    passages += [["la"] * 2 * width, [word.upper() for word in passages[3]]]

    def generate_text() -> str:
        parts = [
            rng.choice([*passages, generate_words(rng, 4), generate_words(rng, width)])
            for _ in range(3)
        ]
        words = [word for part in parts for word in part[rng.choice([0, 0, 1]) :]]
        return "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)

    long_text = " ".join(generate_words(rng, 20_000))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        f"{long_text} the end",
        *(generate_text() for _ in range(80)),
    ]
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    rows = list(
        zip(rng.choices([None, *ids[:30]], k=len(ids)) if has_odd_ids else ids, texts)
    )
    rows += rows[-5:] * has_odd_ids

    min_doc_id_by_ngram = {}
    for doc_id, doc_text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_word_ngrams(doc_text, width):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "found", "variant", "runs"
    )
    results = remove_repeated_passages(docs_df, width).collect()
    assert len(results) == len(rows)
    for row in results:
        words = split_words(row.text)
        removed_positions = {
            position
            for start, ngram in enumerate(get_word_ngrams(row.text, width))
            if row.doc_id is not None and min_doc_id_by_ngram[ngram] < row.doc_id
            for position in range(start, start + width)
        }
        assert (row.n_words, row.n_removed, row.found) == (
            len(words),
            len(removed_positions),
            "mine",
        )
        assert [n for span in row.removed_spans for n in range(*span)] == sorted(
            removed_positions
        )
        assert all(
            a.end < b.start for a, b in zip(row.removed_spans, row.removed_spans[1:])
        )
        assert split_words(row.clean_text) == [
            w for n, w in enumerate(words) if n not in removed_positions
        ]
        assert removed_positions or row.clean_text == row.text


@pytest.mark.parametrize(
    "rows", [[], [(1, "too short"), (2, "too short")], [(1, "la " * 200)]]
)
def test_text_is_unchanged_when_documents_share_no_ngram(spark, rows):
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert sorted(result_df.select("doc_id", "clean_text").collect()) == rows
