import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewatch.llm.language_id import (
    Landmarks,
    fit_language_id_model,
    predict_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)

TEXTS = st.lists(st.text("abAé日 ", max_size=12), min_size=1, max_size=10)

# Synthetic languages. The first two share an alphabet but differ in letter frequencies.
LETTERS = {
    "aa": "aaaabbbccdefgh",
    "hh": "abcdeffggghhhh",
    "ru": "абвгдеж",
    "ja": "あいうえお",
}


def spectrum(text: str) -> set[bytes]:
    data = f" {text.lower()} ".encode()
    return {
        data[start : start + n]
        for n in range(1, 5)
        for start in range(len(data) - n + 1)
    }


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_kernel_equals_normalised_shared_ngram_count(texts, landmarks):
    kernel = Landmarks(pa.array(landmarks)).kernel(pa.array([None, *texts]))
    assert not kernel[0].any()
    for row, a in zip(kernel[1:], map(spectrum, texts)):
        expected = [
            len(a & b) / math.sqrt(len(a) * len(b)) for b in map(spectrum, landmarks)
        ]
        assert row == pytest.approx(expected, abs=1e-5)


def test_predicts_held_out_languages_and_handles_edge_cases(spark):
    rng = random.Random(15)
    languages = rng.choices(list(LETTERS), [20, 5, 1, 1], k=700)
    rows = [
        (n, " ".join(generate_words(rng, 25, LETTERS[lang])), lang)
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [(None, None, "xx"), (1, "123", "xx"), (2, "abc", None)]
    training_df = add_conflicting_columns(
        make_documents_df(spark, rows[:500] + rows[:50] + invalid_rows), "label", "rank"
    )
    model = fit_language_id_model(training_df, n_landmarks=64, max_examples=400)
    assert model.languages == sorted(LETTERS)

    edge_case_rows = [
        (None, text) for text in (*EDGE_CASE_TEXTS, "12 + 3 😀", "абв " * 100_000, "a")
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows[500:] + edge_case_rows), "score", "lang_pred"
    )
    predictions = predict_language(docs_df, model).collect()
    assert [row.lang_pred for row in predictions[:200]] == languages[500:]
    assert predictions[-2].lang_pred == "ru"
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LETTERS and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_empty_model_predicts_undetermined_language(spark):
    model = fit_language_id_model(make_documents_df(spark, []))
    assert predict_language(make_documents_df(spark, []), model).collect() == []
    assert predict_language(make_documents_df(spark, [(1, "abc")]), model).first()[
        -2:
    ] == ("und", 0)
