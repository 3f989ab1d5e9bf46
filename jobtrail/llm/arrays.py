"""Array column expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an associative ``combine``, such as a sum or maximum.

    Appending to an accumulator would copy it for every element, so this uses a Hillis-Steele scan, which
    doubles the stride on each pass.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    def prefix_scan(array: Column) -> Column:
        n_passes = ceil(log2(greatest(size(array), lit(2))))
        strides = transform(
            sequence(lit(0), n_passes - 1), lambda step: F.pow(2, step).cast("int")
        )
        return aggregate(strides, array, scan_step)

    return bind(values, prefix_scan)
