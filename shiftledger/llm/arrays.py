"""Building blocks for array algorithms that are written as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def fold_doubling_strides(
    values: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold `step(array, stride)` over the strides 1, 2, 4 and so on, up to the array length."""

    def fold_strides(initial: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(size(initial))) - 1)
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            initial,
            step,
        )

    return let(values, fold_strides)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum.

    Arrays cannot grow in place, so appending one result at a time would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return fold_doubling_strides(values, scan_step)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))
