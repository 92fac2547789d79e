"""Strict parsers for the source system's string columns.

Spark's casts are too lenient for raw data: they accept '2024' as a timestamp and '1e3' as an amount. Each parser
therefore validates the format before casting. Leading and trailing spaces are ignored; invalid values become null.

Parsers take a column name. They are written in SQL because every query stages dozens of columns, and a SQL expression
needs one JVM call where the Column API would need twenty.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class ColumnKind(StrEnum):
    """Logical type of a source string column."""

    TEXT = "text"
    TIME = "time"
    DATE = "date"
    MONEY = "money"
    PERCENT = "percent"
    COUNT = "count"
    FLAG = "flag"


_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_LOCAL_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.\d+)?"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *{pattern} *\z'"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        f"CASE WHEN {_matches_pattern(text, pattern)} THEN try_cast({text} AS {data_type}) END"
    )


def read_time(text: str) -> Column:
    """Parse ISO 8601 to a UTC ``timestamp_ntz``, assuming UTC if there is no offset. Ignores the session time zone."""
    return F.expr(f"""CASE
            WHEN {_matches_pattern(text, _LOCAL_TIMESTAMP_PATTERN + "Z?")}
            THEN try_cast(substring_index({text}, 'Z', 1) AS TIMESTAMP_NTZ)
            WHEN {_matches_pattern(text, _LOCAL_TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN)}
            THEN try_cast(substr({text}, 1, length(rtrim({text})) - 6) AS TIMESTAMP_NTZ)
                - try_cast(substr(rtrim({text}), -6) AS INTERVAL HOUR TO MINUTE)
        END""")


def read_date(text: str) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "DATE")


def read_money(text: str) -> Column:
    """Parse a plain decimal number as ``decimal(12,2)``, rounding half away from zero."""
    return _cast_if_matches(text, _NUMBER_PATTERN, "DECIMAL(12,2)")


def read_percent(text: str) -> Column:
    """Parse a plain decimal number as ``decimal(5,2)``, rounding half away from zero."""
    return _cast_if_matches(text, _NUMBER_PATTERN, "DECIMAL(5,2)")


def read_count(text: str) -> Column:
    """Parse a signed 32-bit integer."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "INT")


def read_flag(text: str) -> Column:
    """Parse a boolean from the values Spark's cast accepts: true/t/yes/y/1 or false/f/no/n/0, case-insensitive."""
    return _cast_if_matches(text, r"\w+", "BOOLEAN")


_PARSERS = {
    ColumnKind.TEXT: F.expr,
    ColumnKind.TIME: read_time,
    ColumnKind.DATE: read_date,
    ColumnKind.MONEY: read_money,
    ColumnKind.PERCENT: read_percent,
    ColumnKind.COUNT: read_count,
    ColumnKind.FLAG: read_flag,
}


def parse_column(kind: ColumnKind, text: str) -> Column:
    """Parse a string column according to its logical type."""
    return _PARSERS[kind](text)
