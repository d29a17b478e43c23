"""Strict JSON parsing and serialization.

`from_json` stops after the first value and ignores trailing content. To detect this, the text is
wrapped in an envelope object ending in a sentinel field, which is only parsed if everything before
it is well formed. A trailing `,"key":value` would still be valid inside an object, so the text must
also parse inside an array. Only a single JSON value passes both checks.
"""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    instr,
    length,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from aislewatch.functions.columns import ColumnOrName, as_column, is_true, let
from aislewatch.functions.numeric import finite
from aislewatch.schemas import BOOLEAN, DOUBLE, STRING, record

_READ_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flawed"}
_WRITE_OPTIONS = {"ignoreNullFields": "true", "timeZone": "UTC"}

# Strings that Spark parses as numbers even though they are quoted.
_QUOTED_NUMBER = '"[+-]?(?:NaN|INF|Infinity)"'


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is one complete JSON value. Unquoted NaN and Infinity are allowed."""
    text = as_column(text)
    return is_true(
        _parse_with_envelope(text, record()).complete & _is_single_value(text)
    )


def parse_json(text: ColumnOrName, schema: DataType) -> Column:
    """Parse the text with `schema`; return null unless it is one complete JSON value of that type.

    Unknown fields are ignored. A field with the wrong type becomes null without affecting the rest.
    """
    text, envelope_schema = as_column(text), record(body=schema, flawed=STRING)
    # The fallback is only needed for type mismatches, non-finite numbers or malformed JSON.
    fast_result = _parse_with_envelope(
        text, envelope_schema, allowNonNumericNumbers="false"
    )
    fallback_result = _parse_with_envelope(
        _nullify_quoted_numbers(text, schema), envelope_schema
    )

    def select_result(envelope: Column) -> Column:
        is_valid = envelope.complete & envelope.flawed.isNull() & _is_single_value(text)
        return when(is_valid, envelope.body).when(is_json(text), fallback_result.body)

    return let(fast_result, select_result)


def json_safe_columns(schema: StructType) -> list[Column]:
    """Return the columns of `schema`, nulling non-finite doubles, which JSON can't represent."""
    return [
        (
            finite(field.name).alias(field.name)
            if field.dataType == DOUBLE
            else col(field.name)
        )
        for field in schema
    ]


def to_json_object(schema: StructType) -> Column:
    """Serialize the columns of `schema` as one-line JSON, omitting null and non-finite fields."""
    return to_json(struct(*json_safe_columns(schema)), _WRITE_OPTIONS)


def _parse_with_envelope(text: Column, schema: StructType, **options: str) -> Column:
    envelope = concat(lit('{"body":'), text, lit(',"complete":true}'))
    return from_json(
        envelope, record(schema, complete=BOOLEAN), _READ_OPTIONS | options
    )


def _is_single_value(text: Column) -> Column:
    """Check that text which parses inside the envelope has no content after its first value."""
    # Most messages are flat objects whose only closing brace is at the end, so skip a second parse.
    is_flat_object = text.startswith("{") & (instr(text, "}") == length(text))
    array_text = concat(lit("["), text, lit("]"))
    return is_flat_object | _parse_with_envelope(array_text, record()).complete


def _nullify_quoted_numbers(text: Column, schema: DataType) -> Column:
    """Replace strings such as "NaN" in double fields with null so they don't parse as numbers."""
    field_pattern = "|".join(_double_fields(schema))
    if not field_pattern:
        return text
    return regexp_replace(
        text, rf'("(?:{field_pattern})"\s*:\s*){_QUOTED_NUMBER}', "$1null"
    )


def _double_fields(schema: DataType) -> Iterator[str]:
    if isinstance(schema, ArrayType):
        yield from _double_fields(schema.elementType)
    elif isinstance(schema, StructType):
        for field in schema:
            yield from (
                [field.name]
                if field.dataType == DOUBLE
                else _double_fields(field.dataType)
            )
