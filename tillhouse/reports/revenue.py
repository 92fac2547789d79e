"""Revenue reports by store and period. Sales are aggregated first, then the small result is joined to known stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import difference, safe_divide, total, sum_or_zero
from tillhouse.functions.times import period_start
from tillhouse.operators.joins import semi_join

# Date formats for month, quarter and year labels, e.g. '2024-03', '2024-Q1' and '2024'.
_PERIOD_FORMATS = ("yyyy-MM", "yyyy-'Q'Q", "yyyy")


def by_store(order_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return net revenue per store name and city, highest first."""
    return (
        order_sales.groupBy("store_id")
        .agg(total("net_revenue").alias("revenue"))
        .join(stores, "store_id")
        .groupBy("store_name", "city")
        .agg(total("revenue").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "store_name", "city")
    )


def week_over_week(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare each store's weekly net revenue with the previous week's, which is null if that week had no sales."""
    weekly = (
        sales.groupBy("store_id", period_start("sale_time", "week").alias("week_start"))
        .agg(sum_or_zero("net_revenue").alias("revenue"))
        .filter("week_start IS NOT NULL")
    )
    previous_week_window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        semi_join(weekly, stores, "store_id")
        .withColumn("previous_revenue", F.max("revenue").over(previous_week_window))
        .withColumn("revenue_change", difference("revenue", "previous_revenue"))
        .withColumn("change_ratio", safe_divide("revenue_change", "previous_revenue"))
    )


def calendar_rollup(order_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up orders, customers and revenue by month, quarter, year and 'all', per store and chain-wide (null store).

    Orders are pre-aggregated by month, store and customer before the rows are expanded into the eight groupings.
    """
    amount_cols = ("gross_revenue", "net_revenue", "order_discounts")
    periods = F.array(
        *(F.date_format("month", fmt) for fmt in _PERIOD_FORMATS), F.lit("all")
    )
    return (
        semi_join(order_sales, stores, "store_id")
        .withColumnRenamed("discount_amount", "order_discounts")
        .groupBy(
            period_start("ordered_at", "month").alias("month"),
            "store_id",
            "customer_id",
        )
        .agg(
            F.count("*").alias("orders"),
            *(F.sum(column).alias(column) for column in amount_cols),
        )
        .filter("month IS NOT NULL")
        .withColumn("period", F.explode(periods))
        .groupingSets([["period", "store_id"], ["period"]], "period", "store_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            *(sum_or_zero(column).alias(column) for column in amount_cols),
        )
    )


def holiday_uplift(
    sales: DataFrame, stores: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return each store's mean daily revenue on holidays, weekends and weekdays, and its ratio to the weekday mean.

    Every calendar day from a store's first sale to its last is counted, including days with no sales.
    """
    day_kind = (
        F.when(F.col("is_public_holiday"), "holiday")
        .when(F.col("is_weekend"), "weekend")
        .otherwise("weekday")
    )
    calendar = dim_date.select("date", day_kind.alias("day_kind"))
    daily = sales.groupBy("store_id", F.to_date("sale_time").alias("date")).agg(
        F.sum("net_revenue").alias("revenue")
    )
    store_window = Window.partitionBy("store_id")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("date").over(store_window.orderBy("date")), 1), "date"
    )
    gap_filled = (
        semi_join(daily.join(calendar, "date", "left_semi"), stores, "store_id")
        .withColumn("idle_until", gap_end_date)
        .select(
            "store_id",
            "revenue",
            F.posexplode(F.sequence("date", "idle_until")).alias("idle_days", "date"),
        )
    )
    daily_revenue = F.when(F.col("idle_days") == 0, F.col("revenue"))
    weekday_baseline = F.max(
        F.when(F.col("day_kind") == "weekday", F.col("revenue_per_day"))
    ).over(store_window)
    return (
        gap_filled.join(calendar, "date")
        .groupBy("store_id", "day_kind")
        .agg(F.count("*").alias("days"), sum_or_zero(daily_revenue).alias("revenue"))
        .withColumn("revenue_per_day", safe_divide("revenue", "days"))
        .withColumn("uplift", safe_divide("revenue_per_day", weekday_baseline))
    )
