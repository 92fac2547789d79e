"""Aggregates and ratios with consistent result types across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

TOTAL_TYPE = "decimal(38,2)"


def total(amount: ColumnOrName) -> Column:
    """Return the exact decimal sum, or null if there are no values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Return the exact decimal sum, or 0 if there are no values."""
    return F.zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right`` cast to ``TOTAL_TYPE``."""
    return (as_column(left) - as_column(right)).cast(TOTAL_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def units_in(quantity: ColumnOrName) -> Column:
    """Return the inbound units of a signed stock movement, or 0 if there are none."""
    return F.greatest(as_column(quantity).cast("long"), F.lit(0))


def units_out(quantity: ColumnOrName) -> Column:
    """Return the outbound units of a signed stock movement, or 0 if there are none."""
    return F.greatest(-as_column(quantity).cast("long"), F.lit(0))
