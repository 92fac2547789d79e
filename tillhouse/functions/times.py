"""Date and time arithmetic on UTC values stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time zone, which shifts
timestamps that fall in a daylight saving gap. The expressions here avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a UTC ``timestamp_ntz`` literal."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def period_start(timestamp: ColumnOrName, period: str) -> Column:
    """Truncate a timestamp to the first day of its 'week' (Monday), 'month', 'quarter' or 'year'."""
    return F.trunc(F.to_date(timestamp), period)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start))
