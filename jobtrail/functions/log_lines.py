"""Expressions over log lines of the form ``2025-03-04 10:22:31 LEVEL Logger: message``."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, substr, substring_index

CAUSE_PREFIX = "Caused by: "

_HEADER_PATTERN = (
    r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d (?:DEBUG|INFO|WARN|ERROR) [A-Za-z]+: "
)


def has_level(line: Column, level: str) -> Column:
    """Check whether the line's third space-separated field is ``level``. Never null.

    The substring check skips the regex for most lines and is pushed down to the Parquet reader.
    """
    return (
        line.isNotNull()
        & line.contains(f" {level}")
        & line.rlike(rf"\A[^ ]* [^ ]* {level}( |\z)")
    )


def is_header(line: Column) -> Column:
    """Check whether the line starts a log record with a timestamp, level and logger."""
    return line.rlike(_HEADER_PATTERN)


def parse_header_fields(header: Column) -> dict[str, Column]:
    """Extract the level, logger and message from a line that satisfies `is_header`."""
    prefix = substring_index(header, ": ", 1)
    return {
        "level": substring_index(substring_index(prefix, " ", -2), " ", 1),
        "logger": substring_index(prefix, " ", -1),
        "message": substr(header, length(prefix) + len(": ") + 1),
    }


def extract_cause_exception(line: Column) -> Column:
    """Extract the exception name from a 'Caused by: ' line."""
    return substring_index(substr(line, lit(len(CAUSE_PREFIX) + 1)), ":", 1)
