import math
import random
from collections import Counter

import numpy as np
import pytest

from aislewatch.llm import bloom, packets
from aislewatch.llm.arrays import mix64
from aislewatch.llm.ngram_model import (
    BACKOFF_WEIGHT,
    HEAPS_EXPONENT,
    score_documents,
    train_ngram_model,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowercase_ascii,
    add_conflicting_columns,
    split_words,
)


def generate_markov_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate words from a Markov chain with only a few successors per word."""
    word_ids = [rng.randrange(200)]
    for _ in range(n_words):
        word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % 200)
    return [f"Word{word_id}" for word_id in word_ids]


def with_edges(text: str | None) -> tuple:
    return (None, *split_words(lowercase_ascii(text)), None)


def expected_scores(training_texts: list, rows: list[tuple], order: int) -> list[dict]:
    counts = Counter(
        tokens[end - n : end]
        for tokens in map(with_edges, training_texts)
        for n in range(1, order + 1)
        for end in range(max(n, 2), len(tokens) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def get_quantised_count(ngram: tuple) -> float:
        level = counts[ngram].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    def estimate_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (get_quantised_count(ngram) + 0.1) / smoothed_total
        context_count = get_quantised_count(ngram[:-1])
        backoff = BACKOFF_WEIGHT * max(context_count, 1) ** HEAPS_EXPONENT
        return (
            get_quantised_count(ngram) + backoff * estimate_probability(ngram[1:])
        ) / (context_count + backoff)

    def compute_scores(doc_id: int | None, tokens: tuple) -> dict:
        ngrams = [
            tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        return {
            "doc_id": doc_id,
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1:] in counts for ngram in ngrams),
            "train_tokens": sum(unigram_counts),
            "base_score": sum(
                math.log10((counts[ngram[-1:]] + 0.1) / smoothed_total)
                for ngram in ngrams
            ),
            "score": sum(math.log10(estimate_probability(ngram)) for ngram in ngrams),
        }

    return [compute_scores(doc_id, with_edges(text)) for doc_id, text in rows]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = mix64(np.arange(100_000))
    counts = np.random.default_rng(0).zipf(1.8, 50_000)
    bloom_filter = bloom.LogFrequencyFilter(n_blocks=1)
    bloom_filter.add_block(0, bloom.build_block(keys[:50_000], counts))
    levels = bloom_filter.levels(keys)
    true_levels = [int(count).bit_length() for count in counts] + [0] * 50_000
    assert (levels >= true_levels).all()
    assert (levels > true_levels).mean() < 0.008


@pytest.mark.parametrize("order", [2, 3])
def test_scores_with_oversized_filter_match_quantised_count_reference(
    spark, monkeypatch, order
):
    monkeypatch.setattr(bloom, "BITS_PER_ENTRY", 2000)
    monkeypatch.setattr(packets, "FAN_OUT", 8)
    rng = random.Random(4)
    training_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        *(" ".join(generate_markov_words(rng, 80)) for _ in range(30)),
    ]
    rows = [
        *enumerate(
            [
                *training_texts,
                "unseen words",
                " ".join(generate_markov_words(rng, 5000)),
            ]
        ),
        (None, "a"),
    ]
    rows.append(rows[4])
    model = train_ngram_model(
        make_documents_df(spark, enumerate(training_texts)), order
    )
    scores_df = score_documents(
        add_conflicting_columns(make_documents_df(spark, rows), "score"), model
    )
    assert_same_rows(scores_df, expected_scores(training_texts, rows, order))


def test_held_out_text_outscores_shuffled_text_with_and_without_broadcast(spark):
    rng = random.Random(5)
    model = train_ngram_model(
        make_documents_df(
            spark, [(n, " ".join(generate_markov_words(rng, 500))) for n in range(60)]
        )
    )
    held_out_words = generate_markov_words(rng, 2000)
    texts = [
        " ".join(held_out_words),
        " ".join(rng.sample(held_out_words, len(held_out_words))),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    scores = collect_rows(score_documents(docs_df, model))
    assert (
        scores[0]["score"] > scores[0]["base_score"] + 1000 > scores[1]["score"] + 1000
    )
    assert_same_rows(score_documents(docs_df, model, max_broadcast_bytes=0), scores)


def test_empty_model_scores_zero(spark):
    model = train_ngram_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    assert score_documents(make_documents_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0, 0)
    ]
