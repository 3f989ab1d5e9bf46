"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    when,
)

_ASCII_WHITESPACE = " \t\n\r\f\v"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def non_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def first_non_empty(*cols: Column | str) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return coalesce(*map(non_empty, cols))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(_ASCII_WHITESPACE))


def parse_id(text: Column | str) -> Column:
    """Parse the stripped text as a signed 64-bit decimal integer, or return null if it is invalid."""
    stripped = strip_whitespace(text)
    return when(stripped.rlike(_INTEGER_PATTERN), stripped.try_cast("bigint"))


def mask_digits(text: Column | str, mask: str = "#") -> Column:
    """Replace each run of ASCII digits with a single ``mask``."""
    return regexp_replace(text, r"\d+", mask)


def format_cell(value: Column, max_width: int) -> Column:
    """Format a value as a string, truncated to ``max_width`` characters with '...'. Null is rendered as NULL."""
    text = coalesce(value.cast("string"), lit("NULL"))
    return when(
        length(text) > max_width, concat(text.substr(1, max_width - 3), lit("..."))
    ).otherwise(text)


def error_signature(message: Column | str) -> Column:
    """Normalize the first line of an error message by masking quoted values and numbers."""
    first_line = substring_index(null_to_empty(message), "\n", 1)
    masked = mask_digits(regexp_replace(first_line, "'[^']*'", "?"))
    return trim(regexp_replace(masked, " +", " "))
