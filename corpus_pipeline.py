"""A five-stage pipeline that turns raw documents into training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory containing the
labels and benchmark tables. Every stage except the last preserves its input columns.

Null or empty text passes every stage and is encoded as just the end-of-document token. Duplicate
rows are removed during near-deduplication. Rows with a null `doc_id` are never deduplicated.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from aislewatch.llm.decontamination import find_contamination
from aislewatch.llm.near_duplicates import drop_near_duplicates
from aislewatch.llm.packing import pack_documents
from aislewatch.llm.queries import END_OF_DOCUMENT_ID, select_by_quality_labels
from aislewatch.llm.repeated_passages import remove_repeated_passages
from aislewatch.llm.tables import read_benchmark, read_documents, repartition_if_small
from aislewatch.primitives.staging import scratch_folder
from aislewatch.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality."""
    return (
        select_by_quality_labels(_nest_document(docs), sf_dir)
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has, and drop what that empties."""
    deduped_df = remove_repeated_passages(_nest_document(docs))
    is_modified = col("n_removed") > 0
    remaining_df = deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    return _apply_clean_text(remaining_df, is_modified)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and remove benchmark phrases from those below the threshold."""
    annotated_df = find_contamination(
        _nest_document(docs), read_benchmark(spark, sf_dir)
    )
    return _apply_clean_text(
        annotated_df.filter(~col("contaminated")), col("n_hit") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split into sequences of power-of-two length, numbered by bucket and batch."""
    return pack_documents(docs, end_id=END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared storage."""
    staging_dir = scratch_folder(spark, "corpus")
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, repartition_if_small(df), sf_dir).write.parquet(
            f"{staging_dir}/{name}"
        )
        df = spark.read.parquet(f"{staging_dir}/{name}")
    return df


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting the full row in a struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def _apply_clean_text(df: DataFrame, is_modified: Column) -> DataFrame:
    n_chars = when(is_modified, length("clean_text")).otherwise(col("document.n_chars"))
    cleaned = (
        col("document")
        .withField("text", col("clean_text"))
        .withField("n_chars", n_chars)
    )
    return df.select(cleaned.alias("document")).select("document.*")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
