"""Text-to-SQL log analysis: audit LLM-generated SQL and score the answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    forall,
    from_json,
    isnotnull,
    lit,
    map_values,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, VariantType

from aislewatch.functions.columns import is_true, let, with_fixed
from aislewatch.functions.json_text import parse_json
from aislewatch.functions.sql_text import (
    GuardStatus,
    find_forbidden_keyword,
    validate_statement,
    has_code_block,
    extract_statement,
)
from aislewatch.schemas import STRING

NUMBER_TOLERANCE = 0.5

_RESULT_SCHEMA = ArrayType(MapType(STRING, VariantType()))
_LONG_INTEGER_PATTERN = "[0-9]{19,}"


def extract_statements(log: DataFrame) -> DataFrame:
    reply = col("reply")
    return log.select(
        "ask_id",
        has_code_block(reply).alias("fenced"),
        extract_statement(reply).alias("statement"),
    )


def audit_statements(log: DataFrame) -> DataFrame:
    """Return the SQL guard's verdict for each logged statement and the forbidden keyword, if any."""
    statement = col("statement")
    keyword = when(
        col("verdict") == GuardStatus.FORBIDDEN_KEYWORD,
        find_forbidden_keyword(statement),
    )
    return (
        extract_statements(log)
        .withColumn("verdict", validate_statement(statement))
        .select("ask_id", "verdict", keyword.alias("keyword"))
    )


def with_answer_match(log: DataFrame) -> DataFrame:
    """Add the `with_match_counts` columns and a `correct` flag for each answer."""
    all_matched = is_true(col("n_matched") == col("n_expected"))
    return with_match_counts(log).withColumn(
        "correct", col("error_text").isNull() & all_matched
    )


def with_match_counts(results: DataFrame) -> DataFrame:
    """Add `n_expected` and `n_matched` by comparing the JSON `expected_rows` and `returned_rows`.

    Column names, column order and extra columns are ignored. An expected row is matched if a single
    returned row contains all its values, with numbers compared within `NUMBER_TOLERANCE`.
    """
    expected = col("expected")
    returned = col("returned")
    matched = F.filter(
        expected,
        lambda row: exists(returned, lambda candidate: _row_matches(candidate, row)),
    )
    # Repartition because the input has few file splits and comparing costs far more than a shuffle.
    return (
        results.repartition(results.sparkSession.sparkContext.defaultParallelism)
        .transform(
            with_fixed,
            expected=_parse_result_rows("expected_rows", digits_as_text=False),
        )
        .transform(
            with_fixed,
            returned=_parse_result_rows("returned_rows", digits_as_text=True),
        )
        .withColumns(
            {"n_expected": array_size(expected), "n_matched": array_size(matched)}
        )
        .drop("expected", "returned")
    )


def answer_accuracy(log: DataFrame) -> DataFrame:
    """Compute the fraction of questions answered correctly in each evaluation."""
    return (
        with_answer_match(log)
        .groupBy("eval_id")
        .agg(
            count("*").alias("n_total"),
            count_if("correct").alias("n_correct"),
            count("error_text").alias("n_errors"),
        )
        .withColumn("accuracy", col("n_correct") / col("n_total"))
    )


def _parse_result_rows(text: str, *, digits_as_text: bool) -> Column:
    """Parse a JSON array of objects into structs of `numbers` and `texts` (all other values)."""

    def parse_value(value: Column) -> Column:
        def convert_by_type(data_type: Column) -> Column:
            is_number = data_type.isin("BIGINT", "DOUBLE") | data_type.startswith(
                "DECIMAL"
            )
            as_text = when(~is_number, to_json(value))
            if digits_as_text:
                as_text = as_text.when(data_type == "BIGINT", _quote(to_json(value)))
            number = when(is_number, value.cast("double"))
            return struct(number.alias("number"), as_text.alias("text"))

        return let(schema_of_variant(value), convert_by_type)

    def parse_row(row: Column, raw_row: Column) -> Column:
        # VARIANT rounds integers wider than 64 bits, so read their digits from the raw strings.
        long_integers = F.filter(
            map_values(raw_row), lambda v: v.rlike(rf"\A-?{_LONG_INTEGER_PATTERN}\z")
        )
        quoted_integers = coalesce(transform(long_integers, _quote), array())
        return let(
            transform(map_values(row), parse_value),
            lambda values: struct(
                array_compact(values.number).alias("numbers"),
                concat(array_compact(values.text), quoted_integers).alias("texts"),
            ),
        )

    needs_raw_rows = lit(digits_as_text) & col(text).rlike(_LONG_INTEGER_PATTERN)
    raw_rows = when(needs_raw_rows, from_json(text, ArrayType(MapType(STRING, STRING))))
    return let(
        parse_json(text, _RESULT_SCHEMA),
        lambda rows: when(
            forall(rows, isnotnull),
            zip_with(rows, coalesce(raw_rows, array()), parse_row),
        ),
    )


def _quote(text: Column) -> Column:
    return concat(lit('"'), text, lit('"'))


def _row_matches(returned: Column, expected: Column) -> Column:
    def has_number_near(target: Column) -> Column:
        return exists(
            returned.numbers, lambda number: F.abs(number - target) <= NUMBER_TOLERANCE
        )

    has_all_texts = forall(
        expected.texts, lambda text: array_contains(returned.texts, text)
    )
    return has_all_texts & forall(expected.numbers, has_number_near)
