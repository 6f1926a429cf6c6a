"""Array expressions that Spark lacks, built from its higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array. The identity of `combine` must be 0.

    Each step doubles the range an element covers (Hillis-Steele). Appending to an accumulator would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: combine(value, element_or_zero(acc, index - offset)),
        )

    def run_scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return bind_once(values, run_scan)


def element_or_zero(values: Column, index: Column) -> Column:
    """Return the element at the zero-based `index`, or 0 if it is out of bounds."""
    return F.coalesce(F.get(values, index), F.lit(0))
