"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``timestamp_diff``, ``date_trunc`` and ``unix_micros`` all convert through the session time zone and are
off by an hour around daylight saving transitions. This module uses only interval arithmetic, which is
independent of the time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds(n_seconds: Column | int) -> Column:
    """Create an interval from a whole number of seconds."""
    return lit(n_seconds).cast("interval second")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def get_time_bucket(timestamp: Column, width_s: int) -> Column:
    """Return the index of the ``width_s``-second time bucket that contains ``timestamp``."""
    return integer_divide(
        (timestamp - timestamp_ntz_literal(datetime.min)).cast("bigint"), width_s
    )


def get_bucket_start(bucket: Column, width_s: int) -> Column:
    """Return the start timestamp for a bucket index from `get_time_bucket`."""
    return timestamp_ntz_literal(datetime.min) + seconds(bucket * width_s)
