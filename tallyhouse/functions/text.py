"""String expressions. Only U+0020 counts as a space: tabs, line breaks and non-breaking spaces are not trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    trim,
    upper,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert an empty string to null."""
    return nullif(text, lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim spaces and convert an empty string to null."""
    return empty_to_null(trim(text))


def trim_columns(*columns: str) -> dict[str, Column]:
    """Build a ``DataFrame.withColumns`` mapping that applies ``trim_to_null`` to each column."""
    return {name: trim_to_null(name) for name in columns}


def is_not_blank(text: ColumnOrName) -> Column:
    """Return true unless the text is null, empty or only spaces; never null."""
    return isnotnull(text) & (trim(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only spaces; never null."""
    return isnull(trim_to_null(text))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def flag(condition: Column) -> Column:
    """Convert a condition to a warehouse flag: Y if true, N if false or null."""
    return when(condition, "Y").otherwise("N")


def strict_flag(text: ColumnOrName) -> Column:
    """Return Y for exactly Y, and N for anything else, including lowercase y and null."""
    return flag(as_column(text) == "Y")


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each alphanumeric token: "o'dal-MEK" becomes "O'Dal-Mek".

    Spark's ``initcap`` treats only spaces as word boundaries, which is wrong for names.
    """

    def capitalize(token: Column) -> Column:
        first_char = left(token, lit(1))
        # Skip letters that uppercase to multiple characters, so the function stays idempotent.
        upper_char = when(length(upper(first_char)) == 1, upper(first_char)).otherwise(
            first_char
        )
        capitalized = concat(upper_char, lower(substr(token, lit(2))))
        return when(first_char.rlike(r"[\p{L}\p{N}]"), capitalized).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"), 0)
    return array_join(transform(tokens, capitalize), "")
