import random

import pytest

import corpus_pipeline
from aislewatch.llm.tables import TABLE_SCHEMAS
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    generate_words,
    add_conflicting_columns,
    split_words,
)

RNG = random.Random(16)
VOCABULARY = generate_words(RNG, 200)


def text(n_words: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n_words))


def write_corpus(spark, corpus_dir, docs_df, high_quality_ids, benchmark_items) -> str:
    docs_df.write.parquet(f"{corpus_dir}/documents")
    make_df(
        spark, TABLE_SCHEMAS["labels"], [(n, 1) for n in high_quality_ids]
    ).write.parquet(f"{corpus_dir}/labels")
    make_df(spark, "item_id string, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark"
    )
    return str(corpus_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    clean_texts = {n: text(300) for n in range(60)} | {
        60: None,
        61: "",
        62: text(30_000),
    }
    benchmark_text = text(14)
    unique_text = text(600)
    passage = " ".join(clean_texts[2].split()[:70])
    # Synthetic cases: low-quality text, duplicates, a shared passage, and two benchmark leaks.
    injected_texts = {
        100: text(200).replace(" ", " ### "),
        101: clean_texts[0],
        102: f"{clean_texts[1]} {text(5)}",
        103: f"{passage}\n{unique_text}",
        104: passage,
        105: f"{text(30)} {benchmark_text}",
        106: f"{benchmark_text} {text(600)}",
    }
    rows = [
        (n, body, "xx", None, len(body or ""))
        for n, body in (clean_texts | injected_texts).items()
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*rows, rows[5]]), "kept", "clean_text", "document"
    )
    corpus_dir = write_corpus(
        spark, tmp_path, docs_df, [*range(40), 62], [("a", benchmark_text)]
    )

    texts = clean_texts | injected_texts
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        output_rows = docs_df.collect()
        assert all(
            row.n_chars == len(row.text or "") and row.kept == "mine"
            for row in output_rows
        )
        dropped_ids_by_stage.append(texts.keys() - {row.doc_id for row in output_rows})
        texts = {row.doc_id: row.text for row in output_rows}

    assert dropped_ids_by_stage == [{100}, {101, 102}, {104}, {105}]
    assert len(output_rows) == len(texts) and clean_texts.items() <= texts.items()
    assert texts[103] == unique_text
    assert split_words(texts[106]) == split_words(injected_texts[106])[14:]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert {piece.doc_id for piece in pieces} == texts.keys()


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None)]])
def test_pipeline_handles_empty_or_all_null_corpus(spark, tmp_path, rows):
    corpus_dir = write_corpus(spark, tmp_path, make_documents_df(spark, rows), [], [])
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    assert [piece.length for piece in pieces] == [1] * len(rows)
