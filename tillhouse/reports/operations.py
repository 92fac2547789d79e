"""Store and employee performance reports. Ranks are computed after aggregation, on one row per store or employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide, sum_or_zero, units_in, units_out
from tillhouse.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, elapsed_seconds
from tillhouse.models.payments import valid_payments
from tillhouse.operators.joins import semi_join, lookup
from tillhouse.operators.merge import union_all
from tillhouse.operators.scd2 import build_history_from_log
from tillhouse.sources.folders import Scratch


def lifecycle_kpis(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each store's order count, paid-but-unshipped count, mean days to delivery and delivery speed rank."""
    # Divide exact sums so that equal means compare equal and get the same rank.
    mean_seconds = F.try_divide(F.sum("seconds"), F.count("seconds"))
    rank = F.rank().over(Window.orderBy(F.asc_nulls_last("mean_days_to_delivery")))
    store_kpis = (
        orders.withColumn("elapsed", elapsed_seconds("ordered_at", "delivered_at"))
        .withColumn("seconds", F.when(F.col("elapsed") >= 0, F.col("elapsed")))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if((F.col("status") == "paid") & F.isnull("shipped_at")).alias(
                "stuck_in_paid"
            ),
            F.count("seconds").alias("timed_deliveries"),
            (mean_seconds.cast("double") / SECONDS_PER_DAY).alias(
                "mean_days_to_delivery"
            ),
        )
    )
    kpis_with_name = stores.select("store_id", "store_name").join(
        store_kpis, "store_id"
    )
    return kpis_with_name.withColumn(
        "speed_rank", F.when(F.col("timed_deliveries") > 0, rank)
    )


def status_transitions(order_history: DataFrame) -> DataFrame:
    """Count order status transitions and compute the mean hours spent in the previous status.

    Versions that do not change the status are dropped, and validity intervals are rebuilt from the rest. Each version
    is joined to its predecessor on the interval boundary, so an order with many versions is not forced into one task.
    """

    def join_previous_version(
        versions: DataFrame, history: DataFrame, how: str
    ) -> DataFrame:
        prev = history.selectExpr(
            "order_id",
            "valid_to AS valid_from",
            "valid_from AS since",
            "status AS from_status",
        )
        return versions.join(prev, ["order_id", "valid_from"], how)

    status_changes = Scratch(order_history.sparkSession, "status-entries").keep(
        join_previous_version(order_history, order_history, "left")
        .filter(F.isnull("since") | ~F.equal_null("from_status", "status"))
        .select("order_id", "valid_from", "status")
    )
    change_log = status_changes.selectExpr(
        "order_id", "valid_from AS updated_at", "status", "0 AS record_no"
    )
    status_intervals = build_history_from_log(change_log, "order_id")
    seconds = elapsed_seconds("since", "valid_from")
    return (
        join_previous_version(status_changes, status_intervals, "inner")
        .withColumnRenamed("status", "to_status")
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("orders"),
            safe_divide(F.sum(seconds), F.count("*") * SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
        )
    )


def daily_scorecard(
    orders: DataFrame,
    order_items: DataFrame,
    payments: DataFrame,
    movements: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Aggregate orders, revenue, payments and stock movements by store and day.

    The four inputs are unioned rather than joined to avoid double counting. Order lines and payments share a single
    join to look up their order's store.
    """
    lines_and_payments = [
        order_items.selectExpr(
            "order_id", "true AS is_sale", "created_at AS own_time", "net_revenue"
        ),
        valid_payments(payments).selectExpr(
            "order_id", "paid_at AS own_time", "amount_paid"
        ),
    ]
    order_lookup = orders.select("order_id", "store_id", "ordered_at")
    enriched = lookup(
        union_all(lines_and_payments, fill_missing=True), order_lookup, "order_id"
    )
    event_time = F.coalesce(F.when(F.col("is_sale"), F.col("ordered_at")), "own_time")
    events = [
        orders.selectExpr("store_id", "created_at AS time", "true AS is_order"),
        enriched.select(
            "store_id", event_time.alias("time"), "net_revenue", "amount_paid"
        ),
        movements.selectExpr("store_id", "movement_date AS time", "quantity"),
    ]
    daily = (
        union_all(events, fill_missing=True)
        .groupBy("store_id", F.to_date("time").alias("business_date"))
        .agg(
            F.count("is_order").alias("orders"),
            sum_or_zero("net_revenue").alias("net_revenue"),
            sum_or_zero("amount_paid").alias("amount_paid"),
            F.sum(units_in("quantity")).alias("quantity_in"),
            F.sum(units_out("quantity")).alias("quantity_out"),
        )
        .filter("business_date IS NOT NULL")
    )
    return semi_join(daily, stores, "store_id")


def employee_ranking(
    order_sales: DataFrame, stores: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return order count and net revenue per store and employee, with revenue share and rank within the store."""
    store_window = Window.partitionBy("store_id")
    employee_sales = order_sales.groupBy("store_id", "employee_id").agg(
        F.count("*").alias("orders"), sum_or_zero("net_revenue").alias("revenue")
    )
    return (
        semi_join(employee_sales, stores, "store_id")
        .join(employees.select("employee_id", "role"), "employee_id")
        .select(
            "store_id",
            "employee_id",
            "role",
            "orders",
            "revenue",
            safe_divide("revenue", F.sum("revenue").over(store_window)).alias(
                "revenue_share"
            ),
            F.rank().over(store_window.orderBy(F.desc("revenue"))).alias("store_rank"),
        )
    )
