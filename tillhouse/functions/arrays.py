"""Array expressions missing from Spark, implemented to run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_sums(array_col: Column) -> Column:
    """Return an array's cumulative sums using a doubling scan, since repeated appends would take quadratic time."""

    def add_shifted(acc: Column, step: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: x + F.zeroifnull(F.get(acc, i - F.pow(2, step).cast("int"))),
        )

    def get_scan_steps(values: Column) -> Column:
        return F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)))

    return bind_once(
        array_col,
        lambda values: F.aggregate(get_scan_steps(values), values, add_shifted),
    )
