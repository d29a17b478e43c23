"""Extract SQL from language model responses and validate it before execution."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_replace, size, split, when

from aislewatch.functions.columns import is_true

# Keywords that modify data, permissions or configuration.
FORBIDDEN_KEYWORDS = (
    "INSERT",
    "UPDATE",
    "DELETE",
    "DROP",
    "ALTER",
    "CREATE",
    "TRUNCATE",
    "MERGE",
    "GRANT",
    "REVOKE",
    "EXEC",
    "CALL",
    "SET",
)

_CODE_FENCE = "```"
_WHITESPACE = r"\p{IsWhite_Space}"


class GuardStatus(StrEnum):
    EMPTY = "empty"
    MULTIPLE_STATEMENTS = "multiple_statements"
    NOT_SELECT = "not_select"
    FORBIDDEN_KEYWORD = "forbidden_keyword"
    ALLOWED = "allowed"


def has_code_block(response: Column) -> Column:
    """Check whether the response contains a closed Markdown code block."""
    return is_true(size(_split_on_fences(response)) == 3)


def extract_statement(response: Column) -> Column:
    """Return the first code block, or else the full text, trimmed, without trailing semicolons."""
    code_block = regexp_replace(get(_split_on_fences(response), 1), r"\A(?i:sql)", "")
    text = trim_whitespace(
        when(has_code_block(response), code_block).otherwise(response)
    )
    return _strip_trailing(_strip_trailing(text, ";"), _WHITESPACE)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Null becomes an empty string."""
    left_trimmed = regexp_replace(coalesce(text, lit("")), rf"\A{_WHITESPACE}+", "")
    return _strip_trailing(left_trimmed, _WHITESPACE)


def find_forbidden_keyword(statement: Column) -> Column:
    """Return the first of `FORBIDDEN_KEYWORDS` found as a whole word, even in quotes or comments."""
    return coalesce(
        *[when(_contains_keyword(statement, kw), kw) for kw in FORBIDDEN_KEYWORDS]
    )


def validate_statement(statement: Column) -> Column:
    """Return the rejection reason, or `allowed`. Checks are conservative and may reject safe SQL."""
    return (
        when(statement == "", GuardStatus.EMPTY)
        .when(statement.contains(";"), GuardStatus.MULTIPLE_STATEMENTS)
        .when(~statement.rlike(r"\A(?i:SELECT|WITH)(?!\w)"), GuardStatus.NOT_SELECT)
        .when(
            _contains_keyword(statement, *FORBIDDEN_KEYWORDS),
            GuardStatus.FORBIDDEN_KEYWORD,
        )
        .otherwise(GuardStatus.ALLOWED)
    )


def _strip_trailing(text: Column, character: str) -> Column:
    # The lookbehind keeps matching linear-time on long runs of the character.
    return regexp_replace(text, rf"{character}(?<!{character}{{2}}){character}*+\z", "")


def _split_on_fences(response: Column) -> Column:
    return split(response, _CODE_FENCE, 3)


def _contains_keyword(text: Column, *keywords: str) -> Column:
    return text.rlike(rf"(?<!\w)(?i:{'|'.join(keywords)})(?!\w)")
