"""Inventory fact tables built from staged movements.

Movements are aggregated by day or month before any join or window. This limits skew, since each product and store
pair has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.keys import date_key, surrogate_key, unpack_key
from tillhouse.functions.measures import units_in, units_out
from tillhouse.functions.times import period_start
from tillhouse.models.calendar import Calendar
from tillhouse.models.dimensions import pack_surrogate_key
from tillhouse.operators.joins import join_current, lookup
from tillhouse.operators.merge import sort_globally

_STOCK_KEY = ("product_id", "store_id")


def _flow_aggregates() -> list[Column]:
    return [
        F.sum(units_in("quantity")).alias("quantity_in"),
        F.sum(units_out("quantity")).alias("quantity_out"),
        F.sum("quantity").alias("net_quantity"),
    ]


def _drop_incomplete_movements(movements: DataFrame) -> DataFrame:
    return movements.dropna(subset=[*_STOCK_KEY, "movement_date", "quantity"])


def _stock_window(time_column: str) -> WindowSpec:
    return Window.partitionBy(*_STOCK_KEY).orderBy(time_column)


def daily_flow(movements: DataFrame) -> DataFrame:
    """Sum inbound, outbound and net units per product, store and ``snapshot_date``, keeping null grouping keys."""
    return movements.groupBy(
        *_STOCK_KEY, F.to_date("movement_date").alias("snapshot_date")
    ).agg(*_flow_aggregates())


def fct_inventory_daily(
    movements: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    by_date: bool = False,
) -> DataFrame:
    """Build the daily inventory fact from daily movement totals and dimension keys.

    ``quantity_on_hand`` is the day's net change; use ``running_stock`` for the stock level. ``by_date`` sorts the rows
    before their keys are unpacked to strings.
    """
    daily_df = join_current(
        daily_flow(movements),
        pack_surrogate_key(dim_product, "product_sk"),
        "product_id",
        "product_sk",
    )
    daily_df = lookup(
        daily_df,
        pack_surrogate_key(dim_store, "store_sk").select("store_id", "store_sk"),
        "store_id",
    )
    return (
        sort_globally(daily_df, "snapshot_date", *_STOCK_KEY) if by_date else daily_df
    ).select(
        surrogate_key("snapshot_date", *_STOCK_KEY).alias("inventory_sk"),
        date_key("snapshot_date").alias("snapshot_date_sk"),
        *map(unpack_key, ("product_sk", "store_sk")),
        "quantity_in",
        "quantity_out",
        F.col("net_quantity").alias("quantity_on_hand"),
    )


def running_stock(movements: DataFrame) -> DataFrame:
    """Return the running stock balance per product and store for each day with movements, starting from zero."""
    on_hand = F.sum("net_quantity").over(_stock_window("snapshot_date"))
    daily_df = daily_flow(_drop_incomplete_movements(movements))
    return daily_df.select(
        *_STOCK_KEY, "snapshot_date", "net_quantity", on_hand.alias("running_on_hand")
    )


def stockouts(movements: DataFrame) -> DataFrame:
    """Return end-of-day stockout periods per product and store; ``restocked_on`` is null for ongoing stockouts."""
    daily_window = _stock_window("snapshot_date")
    return (
        running_stock(movements)
        .withColumn("is_out", F.col("running_on_hand") <= 0)
        .withColumn("was_out", F.lag("is_out", default=False).over(daily_window))
        .filter("is_out != was_out")
        .withColumn("restocked_on", F.lead("snapshot_date").over(daily_window))
        .filter("is_out")
        .select(*_STOCK_KEY, F.col("snapshot_date").alias("ran_out_on"), "restocked_on")
        .withColumn("days_out", F.datediff("restocked_on", "ran_out_on"))
    )


def month_end_stock(movements: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Return month-end stock per product and store for every month in ``calendar``, from the first movement onward.

    Balances are forward-filled into months without movements, avoiding a cross join of products, stores and months.
    """
    first_month, last_month = (
        F.lit(day.replace(day=1)) for day in (calendar.first_day, calendar.last_day)
    )
    # Group movements before the calendar start into the preceding month, as the opening balance.
    month = F.greatest(
        period_start("movement_date", "month"), F.add_months(first_month, -1)
    )
    monthly_window = _stock_window("month")
    next_month = F.coalesce(
        F.lead("month").over(monthly_window), F.add_months(last_month, 1)
    )
    has_movements = F.col("idle_months") == 0
    return (
        _drop_incomplete_movements(movements)
        .groupBy(*_STOCK_KEY, month.alias("month"))
        .agg(
            *_flow_aggregates(),
            F.to_date(F.max("movement_date")).alias("last_moved_on"),
        )
        .filter(F.col("last_moved_on") <= F.last_day(last_month))
        .withColumns(
            {
                "on_hand": F.sum("net_quantity").over(monthly_window),
                "next_month": next_month,
            }
        )
        .withColumn("months_held", F.months_between("next_month", "month").cast("int"))
        .withColumn(
            "idle_months", F.explode(F.sequence(F.lit(0), F.col("months_held") - 1))
        )
        .select(
            *_STOCK_KEY,
            F.last_day(F.add_months("month", "idle_months")).alias("month_end"),
            *(
                F.when(has_movements, F.col(name)).otherwise(0).alias(name)
                for name in ("quantity_in", "quantity_out")
            ),
            "on_hand",
            "last_moved_on",
        )
        .filter(F.col("month_end") >= first_month)
    )
