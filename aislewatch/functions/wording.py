"""Template-based summaries of query results that don't require a language model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    concat_ws,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    translate,
    when,
)

from aislewatch.functions.columns import let


def summarize_result(rows_json: Column, column_names: Column, max_rows: int) -> Column:
    """Summarize a JSON array of row objects in English.

    A single row is described in full. For multiple rows, the summary gives the row count, the first
    row, and the range of each numeric column across all rows.
    """

    def format_label(name: Column) -> Column:
        return translate(name, "_", " ")

    def format_value(value: Column) -> Column:
        number = F.round(value.try_cast("decimal(38, 6)"), 3).cast("string")
        return coalesce(regexp_replace(number, r"\.?0*\z", ""), value, lit("unknown"))

    def format_row(row: Column) -> Column:
        parts = transform(
            column_names,
            lambda n: concat_ws(" is ", format_label(n), format_value(row[n])),
        )
        return regexp_replace(
            array_join(parts, ", "), r", (?=[^,]* is [^,]*\z)", " and "
        )

    def format_range(rows: Column, name: Column) -> Column:
        numbers = transform(rows, lambda row: row[name].try_cast("double"))
        low, high = (
            format_value(agg(numbers).cast("string")) for agg in (array_min, array_max)
        )
        sentence = format_string(
            " The %s ranges from %s to %s.", format_label(name), low, high
        )
        return when(array_min(numbers) < array_max(numbers), sentence)

    def build_summary(rows: Column) -> Column:
        row_count = size(rows)
        first_row = format_row(get(rows, 0))
        count_text = when(
            row_count < max_rows, format_string("There are %d results", row_count)
        ).otherwise(f"These are the first {max_rows} results, and there may be more")
        ranges = array_join(
            transform(column_names, lambda name: format_range(rows, name)), ""
        )
        return (
            when(row_count == 0, "Nothing in the history matches.")
            .when(
                (row_count == 1) & (size(column_names) == 1),
                format_string("The %s.", first_row),
            )
            .when(row_count == 1, format_string("There is one result: %s.", first_row))
            .when(
                row_count > 1,
                format_string("%s. In the first, %s.%s", count_text, first_row, ranges),
            )
        )

    return let(from_json(rows_json, "array<map<string, string>>"), build_summary)
