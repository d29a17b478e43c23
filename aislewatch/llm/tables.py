"""Schemas and readers for the tables in a corpus directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewatch.sources.storage import Storage
from aislewatch.sources.tables import read_parquet, table_path

# Typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 2**20

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return read_parquet(
        spark, table_path(spark, data_dir, name), schema, missing_ok=False
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `item_id` and `text`. The schema is inferred because id types vary by benchmark."""
    return spark.read.parquet(table_path(spark, data_dir, "benchmark"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small single-file table across all cores, since Spark would use one task."""
    spark = docs.sparkSession
    files = docs.inputFiles()
    if len(files) == 1 and Storage(spark).size_of(unquote(files[0])) <= ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs
