"""Validate the named queries on the stored corpus against reference SQL, tokenizer and labels."""

import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from aislewatch.llm import queries
from aislewatch.llm.sql import load_corpus_sql
from aislewatch.llm.tables import read_corpus_table
from aislewatch.llm.tokens import default_tokenizer_path
from tests.builders import read_rows
from tests.comparison import assert_same_rows

QUERIES_WITH_SQL = [
    queries.rendered_chats,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.repeated_passage_removals,
]


def assert_matches_sql(spark, corpus_dir: str, query) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(load_corpus_sql(query.__name__)).to_arrow_table()
    assert_same_rows(
        query(spark, corpus_dir).select(expected.column_names), expected.to_pylist()
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_shared_columns(spark, small_data_dir, query):
    assert_matches_sql(spark, small_data_dir, query)


def test_piece_checksums_match_tokenizer_ids(spark, small_data_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_ids_by_doc = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        for doc in read_rows(small_data_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, small_data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "judged"),
    [
        (queries.importance_selection, "true"),
        (queries.quality_outliers, "not base_failed"),
    ],
)
def test_quality_filters_agree_with_labels(spark, data_dir, query, judged):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    rows = query(spark, data_dir).filter(judged).join(labels_df, "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1


def test_language_predictions_are_accurate_on_held_out_documents(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    predictions_df = (
        queries.predicted_languages(spark, data_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions_df.collect()]) > 0.98
    )
