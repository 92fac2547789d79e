"""Payment reports: totals by method, quarantined payments and order reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import struct_of
from tillhouse.functions.measures import difference, safe_divide, total, sum_or_zero
from tillhouse.functions.times import period_start
from tillhouse.models.payments import RefundRule, flag_reason, valid_payments
from tillhouse.operators.merge import union_all


def totals_by_method(payments: DataFrame) -> DataFrame:
    """Return the count and total amount of valid payments per method, excluding refunds, highest amount first."""
    return (
        valid_payments(payments)
        .filter("payment_method IS NOT NULL AND NOT is_refund")
        .groupBy(F.col("payment_method").alias("method_name"))
        .agg(
            F.count("*").alias("transactions"),
            total("amount_paid").alias("total_amount"),
        )
        .orderBy(F.desc("total_amount"), "method_name")
    )


def flagged_by_reason(payments: DataFrame) -> DataFrame:
    """Return the count and total amount of flagged payments per reason, under each refund rule."""
    rule_results = (
        struct_of(refund_rule=F.lit(rule.value), flag_reason=flag_reason(rule))
        for rule in RefundRule
    )
    return (
        payments.select("amount_paid", F.inline(F.array(*rule_results)))
        .filter("flag_reason IS NOT NULL")
        .groupBy("refund_rule", "flag_reason")
        .agg(F.count("*").alias("records"), total("amount_paid").alias("total_amount"))
    )


def flagged_by_week(payments: DataFrame) -> DataFrame:
    """Count total and flagged payments per week. The week-over-week change is null after a week with no payments."""
    weekly = (
        payments.groupBy(
            period_start(F.coalesce("paid_at", "created_at"), "week").alias(
                "week_start"
            )
        )
        .agg(F.count("*").alias("payments"), F.count(flag_reason()).alias("flagged"))
        .filter("week_start IS NOT NULL")
    )
    # An unpartitioned window is safe here because there is only one row per week.
    previous_week_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(
        -7, -7
    )
    return weekly.withColumns(
        {
            "flagged_share": safe_divide("flagged", "payments"),
            "flagged_change": F.col("flagged")
            - F.sum("flagged").over(previous_week_window),
        }
    )


def reconcile_orders(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile order totals against order lines and payments, for every order id in any of the three tables.

    The inputs are unioned and aggregated once, so join fan-out cannot duplicate an amount.
    """
    entries = [
        orders.select(
            "order_id", F.lit(True).alias("is_order"), "total_amount", "discount_amount"
        ),
        order_items.select("order_id", "net_revenue"),
        payments.select("order_id", "amount_paid", "is_refund"),
    ]
    due, paid = F.col("total_amount"), F.col("paid")
    outcome = (
        F.when(F.isnull("is_order"), "no_order")
        .when(due.isNull(), "no_total")
        .when(paid == due, "settled")
        .when(paid == 0, "unpaid")
        .when(paid < due, "underpaid")
        .otherwise("overpaid")
    )
    return (
        union_all(entries, fill_missing=True)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("is_order", "total_amount", "discount_amount")
            ),
            sum_or_zero("net_revenue").alias("lines_net"),
            sum_or_zero(F.when(~F.col("is_refund"), F.col("amount_paid"))).alias(
                "paid"
            ),
            sum_or_zero(F.when(F.col("is_refund"), F.abs("amount_paid"))).alias(
                "refunded"
            ),
        )
        .select(
            "order_id",
            "total_amount",
            "lines_net",
            difference("lines_net", due + F.zeroifnull("discount_amount")).alias(
                "lines_gap"
            ),
            "paid",
            "refunded",
            difference(due, paid).alias("balance"),
            outcome.alias("outcome"),
        )
    )
