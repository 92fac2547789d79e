"""Rules for classifying payments as valid, flagged for quarantine, or unrouted (null amount)."""

from __future__ import annotations

from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.times import timestamp_literal
from tillhouse.sources.tables import Table

ROUTES = ("valid", "flagged", "unrouted")


class RefundRule(StrEnum):
    """Rule for identifying refunds. With ``TYPE_ONLY``, a negative amount without a refund type is an anomaly."""

    TYPE_OR_SIGN = "type_or_sign"
    TYPE_ONLY = "type_only"


def is_refund(rule: RefundRule = RefundRule.TYPE_OR_SIGN) -> Column:
    """Return a non-null boolean column indicating whether a typed payment is a refund."""
    condition = F.col("payment_type").rlike("(?i)refund")
    if RefundRule(rule) is RefundRule.TYPE_OR_SIGN:
        condition |= F.col("amount_paid") < 0
    return F.coalesce(condition, F.lit(False))


def flag_reason(rule: RefundRule = RefundRule.TYPE_OR_SIGN) -> Column:
    """Return the reason a typed payment is anomalous, or null if it is not."""
    amount = F.col("amount_paid")
    return F.when(amount == 0, "zero_amount").when(
        (amount < 0) & ~is_refund(rule), "unexplained_negative"
    )


def route_payments(
    payments: DataFrame, rule: RefundRule = RefundRule.TYPE_OR_SIGN
) -> DataFrame:
    """Assign exactly one ``route`` to each staged payment, and a ``flag_reason`` to flagged payments."""
    route = (
        F.when(F.isnull("amount_paid"), "unrouted")
        .when(F.isnull("flag_reason"), "valid")
        .otherwise("flagged")
    )
    classification_columns = {
        "is_refund": is_refund(rule),
        "flag_reason": flag_reason(rule),
    }
    return payments.withColumns(classification_columns).withColumn("route", route)


def valid_payments(
    payments: DataFrame, rule: RefundRule = RefundRule.TYPE_OR_SIGN
) -> DataFrame:
    """Return valid payments and refunds."""
    return (
        route_payments(payments, rule)
        .filter("route = 'valid'")
        .drop("route", "flag_reason")
    )


def flagged_payments(
    payments: DataFrame, run_time: datetime, rule: RefundRule = RefundRule.TYPE_OR_SIGN
) -> DataFrame:
    """Return anomalous payments for quarantine, with the flag reason and run timestamp."""
    return (
        route_payments(payments, rule)
        .filter("route = 'flagged'")
        .select(
            surrogate_key("payment_id").alias("flagged_payment_sk"),
            "payment_id",
            "order_id",
            "amount_paid",
            "flag_reason",
            timestamp_literal(run_time).alias("flagged_at"),
        )
    )


def write_routed_payments(routed_df: DataFrame, table: Table) -> DataFrame:
    """Write routed payments in one pass and read them back; raise if route counts do not sum to the input count."""
    observation = Observation()
    stored_df = table.replace(
        routed_df.observe(observation, F.count("*").alias("payments"))
    ).read()
    stored_count = stored_df.filter(F.col("route").isin(*ROUTES)).count()
    if stored_count != observation.get["payments"]:
        raise RuntimeError(
            f"the routes hold {stored_count} of {observation.get['payments']} payments"
        )
    return stored_df
