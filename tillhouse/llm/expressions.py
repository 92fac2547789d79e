"""Column expressions for text and arrays. Each runs in roughly linear time in the length of its input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName

WHITESPACE = " \t\n\v\f\r"


def with_computed_columns(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns through a generator, so that the optimiser cannot inline them into filters and lambdas."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
        ),
    )


def replace_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), WHITESPACE[1:], text
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a single character is twice as fast as using a regex."""
    return F.array_remove(F.split(replace_whitespace(text), " "), "")


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points in ``text`` that match the regex character class ``[char_class]``."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def total(array_col: ColumnOrName, data_type: str = "double") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(array_col, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values too large to represent precisely as a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def uniform_hash(*columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
