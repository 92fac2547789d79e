"""The date dimension."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import date_key

# Nigeria's public holidays: New Year, Good Friday, Easter Monday, Workers' Day, Democracy Day, Independence Day,
# Christmas and Boxing Day.
_HOLIDAYS = """
    2023-01-01 2023-04-07 2023-04-10 2023-05-01 2023-06-12 2023-10-01 2023-12-25 2023-12-26
    2024-01-01 2024-03-29 2024-04-01 2024-05-01 2024-06-12 2024-10-01 2024-12-25 2024-12-26
    2025-01-01 2025-04-18 2025-04-21 2025-05-01 2025-06-12 2025-10-01 2025-12-25 2025-12-26
"""
PUBLIC_HOLIDAYS = tuple(map(date.fromisoformat, _HOLIDAYS.split()))

# Month and day names are right-padded with spaces to this width to match SQL's to_char.
_NAME_WIDTH = 9


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range and its public holidays."""

    first_day: date = date(2023, 1, 1)
    last_day: date = date(2025, 12, 31)
    holidays: Sequence[date] = PUBLIC_HOLIDAYS

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before it begins on {self.first_day}"
            )


def dim_date(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """Build the date dimension with one row per calendar day. Weeks are ISO weeks and Monday is day 1."""
    offsets = spark.range(
        0, (calendar.last_day - calendar.first_day).days + 1, numPartitions=1
    )
    dates_df = offsets.select(
        F.date_add(F.lit(calendar.first_day), F.col("id").cast("int")).alias("date")
    )
    month_name, day_name = (
        F.rpad(F.date_format("date", pattern), _NAME_WIDTH, " ")
        for pattern in ("MMMM", "EEEE")
    )
    is_holiday = (
        F.col("date")
        .cast("string")
        .isin([day.isoformat() for day in calendar.holidays])
    )
    return dates_df.select(
        date_key("date").alias("date_sk"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        month_name.alias("month_name"),
        F.weekofyear("date").alias("week_of_year"),
        F.day("date").alias("day_of_month"),
        (F.weekday("date") + 1).alias("day_of_week"),
        day_name.alias("day_name"),
        (F.weekday("date") >= 5).alias("is_weekend"),
        is_holiday.alias("is_public_holiday"),
        F.when(is_holiday, F.concat(day_name, F.lit(" Holiday"))).alias("holiday_name"),
    )
