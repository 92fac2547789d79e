"""Inventory reports: FIFO valuation and reconciliation of stock movements against orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide, sum_or_zero
from tillhouse.operators.joins import join_as_of, lookup
from tillhouse.operators.merge import union_all
from tillhouse.operators.running import with_running_total

_STOCK_KEY = ["product_id", "store_id"]


def reconcile_with_sales(
    orders: DataFrame, order_items: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return each order and product whose shipped units differ from those issued from stock, with its ``outcome``."""
    is_shipped = F.col("status").isin("shipped", "delivered").eqNullSafe(True)
    outcome = (
        F.when(F.isnull("has_order"), "no_order")
        .when(~is_shipped, "not_shipped")
        .when(F.col("gap") > 0, "under_issued")
        .otherwise("over_issued")
    )
    sale_movements = movements.filter(
        "movement_type = 'sale' AND reference_type = 'order'"
    )
    entries = [
        order_items.selectExpr("order_id", "product_id", "quantity AS ordered"),
        sale_movements.selectExpr(
            "reference_id AS order_id", "product_id", "quantity AS moved"
        ),
    ]
    unit_totals = (
        union_all(entries, fill_missing=True)
        .dropna(subset=["order_id", "product_id"])
        .groupBy("order_id", "product_id")
        .agg(
            F.sum("ordered").alias("ordered"),
            F.zeroifnull(-F.sum("moved")).alias("units_issued"),
        )
    )
    return (
        lookup(
            unit_totals,
            orders.selectExpr("order_id", "store_id", "status", "true AS has_order"),
            "order_id",
        )
        .withColumn("units_shipped", F.zeroifnull(F.when(is_shipped, F.col("ordered"))))
        .withColumn("gap", F.col("units_shipped") - F.col("units_issued"))
        .filter("gap != 0")
        .select(
            "order_id",
            "product_id",
            "store_id",
            "units_shipped",
            "units_issued",
            "gap",
            outcome.alias("outcome"),
        )
    )


def fifo_valuation(
    movements: DataFrame, product_history: DataFrame, as_of: date
) -> DataFrame:
    """Return the value at receipt cost and the age of stock on hand at the end of ``as_of``, per product and store.

    Under FIFO, the units on hand are the most recently received; the oldest remaining receipt may be partly consumed.
    """
    ledger = (
        movements.select(*_STOCK_KEY, "movement_id", "movement_date", "quantity")
        .dropna()
        .filter(F.to_date("movement_date") <= as_of)
    )
    balances = (
        ledger.groupBy(*_STOCK_KEY)
        .agg(F.sum("quantity").alias("on_hand"))
        .filter("on_hand > 0")
    )
    receipts = with_running_total(
        ledger.filter("quantity > 0"),
        _STOCK_KEY,
        ["movement_date", "movement_id"],
        "quantity",
    )
    join_key = F.to_json(F.array(*_STOCK_KEY)).alias("shelf")
    remaining = F.col("held")
    received_later = F.col("grand_total") - F.col("running_total")
    fifo_layers = (
        lookup(
            receipts.select("*", join_key),
            balances.select(join_key, "on_hand"),
            "shelf",
            "inner",
        )
        .withColumn("held", F.least("quantity", F.col("on_hand") - received_later))
        .filter(remaining > 0)
    )
    costs = product_history.select("product_id", "valid_from", "valid_to", "cost")
    received_on = F.to_date("movement_date")
    return (
        join_as_of(fifo_layers, costs, "product_id", "movement_date")
        .groupBy(*_STOCK_KEY, "on_hand")
        .agg(
            sum_or_zero(remaining * F.col("cost")).alias("stock_value"),
            F.sum(F.when(F.isnull("cost"), remaining).otherwise(0)).alias(
                "uncosted_units"
            ),
            F.min(received_on).alias("oldest_received_on"),
            safe_divide(
                F.sum(remaining * F.datediff(F.lit(as_of), received_on)),
                F.sum(remaining),
            ).alias("mean_age_days"),
        )
    )
