"""Building blocks for per-row algorithms written with Spark's array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise inline the expression into each lambda that uses it and re-evaluate it
    for every element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array in O(n log n) by doubling the stride."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array)).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            add_shifted,
        )

    return let(values, scan)
