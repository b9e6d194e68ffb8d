"""Helpers for building multi-step computations within a single Spark expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it per use and per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(n log n) by doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def build_steps(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(values, lambda array: aggregate(build_steps(array), array, scan_step))
