"""Synthetic test documents and pure-Python reference implementations of word tokenization."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from aislewatch.llm.batches import arrow_schema
from aislewatch.llm.tables import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "a",
    "One two",
    "ONE\ttwo\n",
    " no break space　 \u0085 \x1c end   ",
    "İstanbul ΟΔΟΣ. Straße é ́x 日本語。 😀😀 ",
    "nul\0byte \0 \0\0",
    "it's <|endoftext|> x<|endoftext|>. 1,234.5!!  a.b",
    "x" * 20_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, letters: str = "abcdefghé"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(1, 11))) for _ in range(n_words)]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, padding missing trailing columns with nulls."""
    schema = arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, StructType.fromDDL(ddl)).coalesce(2)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, TABLE_SCHEMAS["documents"], rows)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output and temp columns, plus a dotted name."""
    extra_cols = (*names, "annotations", "bucket", "count", "odd.name")
    return df.withColumns({name: lit("mine") for name in extra_cols})
