import math
import random

import numpy as np
import pytest

from aislewatch.llm.importance import fit_log_ratios, resample
from aislewatch.llm.queries import select_by_quality_labels
from aislewatch.llm.tables import TABLE_SCHEMAS
from aislewatch.primitives import staging
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_words,
    add_conflicting_columns,
)


def test_keeps_target_like_text_and_drops_junk(spark):
    rng = random.Random(6)
    vocabulary = generate_words(rng, 300)
    clean = [
        " ".join(rng.choices(vocabulary, k=rng.randint(5, 300))) + "."
        for _ in range(300)
    ]
    # Synthetic junk: symbols after every word, menu separators, and repeated words.
    noise_fns = [lambda w: f"{w}$$$", lambda w: f"{w} |", lambda w: f"{w} {w} {w} {w}"]
    junk = [
        " ".join(map(noise_fns[n % 3], rng.choices(vocabulary, k=80)))
        for n in range(45)
    ]
    docs = make_documents_df(spark, enumerate(clean + junk))
    ratios = fit_log_ratios(docs, docs.filter("doc_id < 150"), max_target_documents=100)
    selected = resample(docs, ratios).filter("kept").select("doc_id").collect()
    assert sorted(row.doc_id for row in selected) == list(range(300))


@pytest.mark.parametrize(
    ("ending", "n_labelled"),
    [("", 80), ("", 0), (" {}", 160)],
    ids=["labelled copies", "unlabelled copies", "labelled near copies"],
)
def test_keeps_all_clean_text_despite_large_duplicate_group(
    spark, tmp_path, ending, n_labelled
):
    rng = random.Random(7)
    vocabulary = generate_words(rng, 300)
    clean = [
        " ".join(rng.choices(vocabulary, k=rng.randint(100, 300))) for _ in range(360)
    ]
    # Synthetic data: one heavily duplicated text, and junk with symbols after every word.
    base_text = " ".join(rng.choices(vocabulary, k=900))
    duplicates = [base_text + ending.format(n) for n in range(200)]
    junk = ["$$$ ".join(rng.choices(vocabulary, k=80)) for _ in range(40)]
    labels = [(n, 1) for n in (*range(150), *range(360, 360 + n_labelled))]
    make_df(spark, TABLE_SCHEMAS["labels"], labels).write.parquet(f"{tmp_path}/labels")
    docs = make_documents_df(spark, enumerate(clean + duplicates + junk))
    selected = (
        select_by_quality_labels(docs, str(tmp_path))
        .filter("kept")
        .select("doc_id")
        .collect()
    )
    assert sorted(row.doc_id for row in selected) == list(range(560))


@pytest.mark.parametrize("max_broadcast_rows", [staging.MAX_BROADCAST_ROWS, 0])
def test_duplicate_text_counts_once_and_is_target_if_any_copy_is(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(8)
    rows = [(n, " ".join(generate_words(rng, 40))) for n in range(20)]
    unique_df = make_documents_df(spark, rows)
    duplicates = [
        *((n, rows[n % 7][1]) for n in range(20, 70)),
        rows[0],
        rows[9],
        (None, rows[1][1]),
    ]
    duplicated_df = make_documents_df(spark, rows + duplicates)
    target_df = unique_df.filter("doc_id < 4")
    assert np.array_equal(
        fit_log_ratios(duplicated_df, target_df), fit_log_ratios(unique_df, target_df)
    )


def test_top_k_is_exact_and_sampled_in_proportion_to_weight(spark):
    docs = make_documents_df(spark, [(n, "a" if n % 2 else "") for n in range(20_000)])
    rows = resample(docs, np.full(16, math.log(3) / 2), k=1000).collect()
    selected = [row for row in rows if row.kept]
    assert (
        sorted(row.sample_key for row in selected)
        == sorted(row.sample_key for row in rows)[-1000:]
    )
    assert sum(row.text == "a" for row in selected) == pytest.approx(740, abs=45)


def test_empty_target_keeps_edge_case_rows_with_zero_log_weight(spark):
    docs = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "a")]
    )
    docs = add_conflicting_columns(docs, "kept", "log_weight", "is_target")
    ratios = fit_log_ratios(
        docs, make_df(spark, "doc_id long", [(None,), (0,), (0,), (99,)])
    )
    rows = resample(docs, ratios).select("log_weight", "kept", "is_target").collect()
    assert rows == [(0.0, True, "mine")] * (len(EDGE_CASE_TEXTS) + 2)


def test_top_k_keeps_all_rows_tied_at_cutoff(spark):
    assert (
        resample(make_documents_df(spark, [(1, "a")] * 3), np.zeros(4), k=1)
        .filter("kept")
        .count()
        == 3
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert resample(docs, fit_log_ratios(docs, docs)).collect() == []
