"""Named queries, each of which applies one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from aislewatch.llm.chat import format_chats
from aislewatch.llm.decontamination import find_contamination
from aislewatch.llm.importance import select_by_importance
from aislewatch.llm.language_id import fit_language_id_model, predict_language
from aislewatch.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from aislewatch.llm.ngram_model import score_documents, train_ngram_model
from aislewatch.llm.packing import bucket_pieces, decompose
from aislewatch.llm.quality_rules import assess_quality
from aislewatch.llm.repeated_passages import remove_repeated_passages
from aislewatch.llm.tables import read_benchmark, read_corpus_table, read_documents

END_OF_DOCUMENT_ID = 1


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into power-of-two sequences of up to 2,048 tokens and checksum their ids."""
    pieces = decompose(read_documents(spark, data_dir), end_id=END_OF_DOCUMENT_ID)
    return bucket_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
        "batch",
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model fit on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _fold_id(10) == 0
    scores = score_documents(docs, train_ngram_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and resampling results, targeting documents labelled good."""
    selected = select_by_quality_labels(read_documents(spark, data_dir), data_dir)
    return selected.select("doc_id", "log_weight", "sample_key", "kept")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% similarity over four-word shingles."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fit on 75% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _fold_id(4) == 2
    predictions = predict_language(docs, fit_language_id_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as 50-word duplicates, and hash the remaining text."""
    normalized_text = trim(regexp_replace("clean_text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def select_by_quality_labels(docs: DataFrame, data_dir: str) -> DataFrame:
    """Importance-resample `docs`, targeting those labelled good and non-toxic in `data_dir`."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    targets = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return select_by_importance(docs, targets)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
