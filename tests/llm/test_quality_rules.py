import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from aislewatch.llm.mcd import fast_mcd, fit_mcd, squared_distance
from aislewatch.llm.quality_rules import assess_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_words,
    add_conflicting_columns,
    split_words,
)


def expected_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_and_base_rules_match_reference(spark):
    rng = random.Random(12)
    fragments = ["a", "b", "é#", "<c>", " ", " ", " ", "\n", "\n", "\r", "d", "e"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)),
    ]
    texts += [" ".join(generate_words(rng, n)) for n in (49, 50, 40_000)]
    rows = [(n, text, *rng.choices(["en", None], k=2)) for n, text in enumerate(texts)]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*rows, rows[-2], (None, texts[0])]), "kept", "origin"
    )
    results = assess_quality(docs_df).collect()
    assert len(results) == len(rows) + 2 == len(set(results)) + 1
    column_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    for row in results:
        assert tuple(row[name] for name in column_names) == expected_statistics(
            texts[row.doc_id or 0]
        )
        assert (
            (row.distance is None and not row.kept)
            if row.base_failed
            else row.distance >= 0
        )


def test_detects_outliers_per_source(spark):
    rng = random.Random(13)

    def generate_text(with_symbols: bool) -> str:
        return (" | " if with_symbols else " ").join(
            generate_words(rng, rng.randint(60, 400))
        )

    rows = [(n, generate_text(n < 15), "en", "prose") for n in range(100)]
    rows += [(n, generate_text(n >= 115), "en", "tables") for n in range(100, 200)]
    rows += [(n, generate_text(n < 205), "fr", f"blog {n}") for n in range(200, 260)]
    rows += [(260, generate_text(False), "de", "alone")]
    rejected = (
        assess_quality(make_documents_df(spark, rows)).filter("not kept").collect()
    )
    assert {row.doc_id for row in rejected} == {
        *range(15),
        *range(100, 115),
        *range(200, 205),
    }


def test_rejects_long_pages_of_mostly_duplicate_lines_but_keeps_short_ones(spark):
    rng = random.Random(15)

    def generate_lines(n_lines: int, n_words: int) -> list[str]:
        return [" ".join(generate_words(rng, n_words)) for _ in range(n_lines)]

    # Synthetic pages that repeat either a short line or a block of lines.
    pages = [
        generate_lines(20, 18) + ["badge faced"] * 80,
        generate_lines(60, 18) + ["badge faced"] * 140,
        generate_lines(1, 200) + ["badge faced"] * 4,
        generate_lines(900, 18) + generate_lines(50, 18) * 2,
        *(generate_lines(rng.randint(5, 40), 18) for _ in range(100)),
    ]
    docs_df = make_documents_df(
        spark, [(n, "\n".join(page)) for n, page in enumerate(pages)]
    )
    rejected = assess_quality(docs_df).filter("not kept").collect()
    assert {(row.doc_id, row.base_failed) for row in rejected} == {
        (0, False),
        (1, False),
    }


def test_squared_distance_adds_per_row_noise_to_trailing_variances(spark):
    rng = np.random.default_rng(16)
    covariance = np.cov(rng.normal(size=(4, 6)))
    (vector, centre), noise = rng.normal(size=(2, 4)), [0.5, 0.1, 2.0]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).ravel()
    schema = "vector array<double>, centre array<double>, whitening array<double>"
    df = make_df(spark, schema, [(vector, centre, whitening)])
    (actual,) = df.select(
        squared_distance(4, [lit(variance) for variance in noise])
    ).first()
    inverse = np.linalg.inv(covariance + np.diag([0, *noise]))
    assert actual == pytest.approx((vector - centre) @ inverse @ (vector - centre))


def test_distributed_mcd_matches_local_fit_and_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(14)
    covariance = [[4.0, 1.8], [1.8, 1.0]]
    points = rng.multivariate_normal([10, -5], covariance, 6000)
    points[:1200] = rng.normal([10, 0], 0.3, (1200, 2))
    vectors_df = make_df(
        spark,
        "stratum long, stratum_size long, vector array<double>, draw long",
        [(7, len(points), point, n) for n, point in enumerate(points)],
    )
    fitted_df = vectors_df.join(
        fit_mcd(vectors_df, [0.01, 0.01], vectors_per_task=300), "stratum"
    )
    distances = np.sqrt(
        fitted_df.orderBy("draw").select(squared_distance(2)).toArrow()[0]
    )

    local_fit = fast_mcd(points, np.eye(2) * 1e-4)
    assert local_fit.centre == pytest.approx(points[1200:].mean(axis=0), abs=0.1)
    expected = np.sqrt(local_fit.squared_distances(points))
    assert distances == pytest.approx(expected, rel=0.02, abs=0.05)
    assert distances[:1200].min() > distances[1200:].max()


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []
