import os
import random

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from aislewatch.llm import token_counts
from aislewatch.llm.token_counts import EDITS_TYPE, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_words,
    add_conflicting_columns,
)

EDITED_DOCS_SCHEMA = f"doc_id long, text string, edits {EDITS_TYPE}"


def apply_edits(text: str | None, edits: list[tuple]) -> str:
    text = text or ""
    for start, n_deleted, inserted in edits:
        text = text[: max(start, 0)] + inserted + text[max(start, 0) + n_deleted :]
    return text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_incremental_counts_match_full_retokenization(spark, name):
    rng = random.Random(2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    insertions = [
        "",
        " ",
        "\n ",
        "x",
        "'s",
        ".",
        "́",
        " ",
        "😀",
        " ".join(generate_words(rng, 90)),
    ]

    def generate_edit(text: str | None) -> tuple:
        start = rng.randint(-3, len(text or "") + 3)
        return start, rng.choice([0, 1, 2, 9, 400]), rng.choice(insertions)

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_words(rng, rng.choice([15, 16, 33, 200])))
            for _ in range(150)
        ),
    ]
    rows = [
        (n, text, [generate_edit(text) for _ in range(n % 25)])
        for n, text in enumerate(texts)
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, EDITED_DOCS_SCHEMA, rows), "n_tokens", "tree", "token_tree"
    )
    counts_df = count_tokens(docs_df, edits=col("edits"), tokenizer_path=path).orderBy(
        "doc_id"
    )

    tokenizer = Tokenizer.from_file(path)
    for row, (_, text, edits) in zip(counts_df.collect(), rows, strict=True):
        assert (row.text or "", row.tree) == (apply_edits(text, edits), "mine")
        for text_version, n_tokens in (
            (text, row.n_tokens_before),
            (row.text, row.n_tokens),
        ):
            assert n_tokens == len(
                tokenizer.encode(text_version or "", add_special_tokens=False)
            )


def test_stored_tree_avoids_full_retokenization(spark, monkeypatch):
    initial_row = count_tokens(
        make_documents_df(spark, [(1, "the cat sat " * 30_000)])
    ).first()
    edits = [(120_004, 3, "big dog")]
    stored_df = make_df(
        spark,
        f"{EDITED_DOCS_SCHEMA}, tree binary",
        [(1, initial_row.text, edits, initial_row.token_tree)],
    )
    monkeypatch.setattr(token_counts, "_build_trees", None)
    row = count_tokens(stored_df, edits=col("edits"), trees=col("tree")).first()
    assert (row.n_tokens_before, row.n_tokens) == (90_000, 90_001)
    assert row.n_reencoded_chars < 200


def test_ignores_stale_token_tree(spark):
    stale_df = count_tokens(make_documents_df(spark, [(1, "a b c")])).withColumn(
        "text", lit("house")
    )
    assert count_tokens(stale_df, trees=col("token_tree")).first().n_tokens == 1


def test_ignores_null_edits_and_preserves_duplicate_rows(spark):
    noop_edits = [None, (None, 1, "x"), (0, None, None), (1, -5, "")]
    rows = [
        (1, "a b", noop_edits),
        (1, "a b", noop_edits),
        (None, None, noop_edits),
        (2, "a", None),
    ]
    counts_df = count_tokens(
        make_df(spark, EDITED_DOCS_SCHEMA, rows), edits=col("edits")
    )
    assert counts_df.select("text", "n_tokens").collect() == [("a b", 2)] * 2 + [
        (None, 0),
        ("a", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents_df(spark, [])).collect() == []
