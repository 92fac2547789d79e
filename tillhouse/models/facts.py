"""Order fact tables built from staged data and dimensions.

Orphan rows are preserved: an order line without an order, or a payment from an unknown customer, gets a null
dimension key. Soft-deleted records and cancelled orders are included.

To reduce shuffle size, surrogate keys stay packed and derived columns are deferred until after the last shuffle.
For that reason, facts that will be persisted are sorted here, using ``by_date``.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import date_key, surrogate_key, unpack_key
from tillhouse.functions.times import elapsed_days
from tillhouse.models.dimensions import pack_surrogate_key
from tillhouse.models.payments import RefundRule, valid_payments
from tillhouse.models.staging import gross_revenue
from tillhouse.operators.joins import join_as_of, join_current, lookup
from tillhouse.operators.merge import sort_globally
from tillhouse.operators.running import with_running_total

# The two status sequences an order can follow after 'pending'.
ORDER_PATHS = (("paid", "shipped", "delivered"), ("cancelled",))


class StageTimes(StrEnum):
    """Source of the lifecycle fact's stage timestamps: the current status or the recorded event times."""

    FROM_STATUS = "status"
    FROM_EVENTS = "events"


def sales(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join order lines to orders and add ``sale_time``: ``ordered_at``, falling back to the line's ``created_at``."""
    lines = lookup(order_items, orders.drop("created_at", "updated_at"), "order_id")
    return lines.withColumn("sale_time", F.coalesce("ordered_at", "created_at"))


def order_sales(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each order that has lines, with its total gross and net revenue.

    At this grain, order counts need no ``DISTINCT``, the order discount is additive, and there is no key skew.
    """
    revenue_sums = (
        F.sum(column).alias(column) for column in ("gross_revenue", "net_revenue")
    )
    return orders.join(order_items.groupBy("order_id").agg(*revenue_sums), "order_id")


def _join_order_dimension_keys(
    orders: DataFrame, customers: DataFrame, stores: DataFrame, employees: DataFrame
) -> DataFrame:
    joined_df = join_current(
        orders,
        pack_surrogate_key(customers, "customer_sk"),
        "customer_id",
        "customer_sk",
    )
    joined_df = lookup(
        joined_df,
        pack_surrogate_key(stores, "store_sk").select("store_id", "store_sk"),
        "store_id",
    )
    return lookup(
        joined_df,
        pack_surrogate_key(employees, "employee_sk").select(
            "employee_id", "employee_sk"
        ),
        "employee_id",
    )


def fct_sales(
    order_items: DataFrame,
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    dim_employee: DataFrame,
    keep: Sequence[str] = (),
    by_date: bool = False,
) -> DataFrame:
    """Build the sales fact at order line grain, using the current customer and product versions.

    ``keep`` lists extra staged columns to include. ``discount_amount`` is the order-level discount repeated on each
    line: do not sum it at this grain. Order-level dimension keys are looked up before the join fans out to lines.
    """
    items = order_items.withColumn("_made_on", date_key("created_at"))
    items = join_current(
        items, pack_surrogate_key(dim_product, "product_sk"), "product_id", "product_sk"
    )
    dated_orders = orders.withColumn("_ordered_on", date_key("ordered_at"))
    lines = sales(
        items,
        _join_order_dimension_keys(dated_orders, dim_customer, dim_store, dim_employee),
    )
    lines = lines.withColumn("date_sk", F.coalesce("_ordered_on", "_made_on"))
    return (
        sort_globally(lines, "date_sk", "order_item_id") if by_date else lines
    ).select(
        surrogate_key("order_item_id").alias("sales_sk"),
        "order_item_id",
        "order_id",
        "date_sk",
        *map(unpack_key, ("customer_sk", "product_sk", "store_sk", "employee_sk")),
        "quantity",
        "unit_price",
        "discount_amount",
        gross_revenue(),
        "net_revenue",
        *keep,
    )


def fct_sales_as_of(
    sales_df: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Join each sale to the dimension versions valid at ``sale_time``, so later changes do not affect it."""
    customers = dim_customer.select(
        "customer_id", "customer_sk", "segment", "valid_from", "valid_to"
    )
    products = dim_product.select(
        "product_id",
        "product_sk",
        "category",
        "price",
        "cost",
        "valid_from",
        "valid_to",
    )
    with_customer = (
        join_as_of(sales_df, customers, "customer_id", "sale_time")
        .withColumnRenamed("valid_from", "customer_valid_from")
        .drop("valid_to")
    )
    return join_as_of(with_customer, products, "product_id", "sale_time").select(
        "order_item_id",
        "sale_time",
        "customer_sk",
        "customer_valid_from",
        "segment",
        "product_sk",
        F.col("valid_from").alias("product_valid_from"),
        "category",
        "price",
        "cost",
        "quantity",
        "net_revenue",
    )


def allocate_order_discounts(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Allocate each order's discount across its lines, making it additive at line grain.

    Lines are weighted by positive net revenue, or equally if no line has any. Each allocation is the difference
    between consecutive cumulative allocations truncated to whole cents. This keeps each line within a cent of its
    exact share, and an order's allocations sum exactly to its discount.
    """
    lines = order_items.select("order_item_id", "order_id", "net_revenue")
    discounts = (
        lines.groupBy("order_id")
        .agg(F.bool_or(F.col("net_revenue") > 0).alias("has_revenue"))
        .join(
            orders.select("order_id", "discount_amount").filter("discount_amount != 0"),
            "order_id",
        )
    )
    weight = F.when(
        F.col("has_revenue"), F.greatest("net_revenue", F.lit(0))
    ).otherwise(1)
    weighted_df = lookup(lines, discounts, "order_id", "inner").withColumn(
        "weight", (100 * weight).cast("long")
    )

    def cumulative_cents(cumulative_weight: str) -> Column:
        return F.expr(
            f"(100 * discount_amount * ({cumulative_weight})) DIV grand_total"
        )

    allocations = with_running_total(
        weighted_df, ["order_id"], ["order_item_id"], "weight"
    ).select(
        "order_item_id",
        (
            cumulative_cents("running_total")
            - cumulative_cents("running_total - weight")
        ).alias("cents"),
    )
    allocated_discount = F.expr("zeroifnull(cents) * 0.01").cast("decimal(12,2)")
    return lines.join(allocations, "order_item_id", "left").select(
        "order_item_id",
        "order_id",
        "net_revenue",
        allocated_discount.alias("allocated_discount"),
        (F.col("net_revenue") - allocated_discount).alias("revenue_after_discount"),
    )


def fct_payments(
    payments: DataFrame,
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_store: DataFrame,
    rule: RefundRule = RefundRule.TYPE_OR_SIGN,
    point_in_time: bool = False,
    by_date: bool = False,
) -> DataFrame:
    """Build the payments fact: one row per valid payment or refund, with the order's store and the paying customer.

    Uses the current customer version or, with ``point_in_time``, the version valid at ``paid_at``. The payment method
    dimension is derived from the same payments, so its key is computed without a join.
    """
    valid_df = valid_payments(payments, rule).withColumn("date_sk", date_key("paid_at"))
    valid_df = lookup(valid_df, orders.select("order_id", "store_id"), "order_id")
    customers = pack_surrogate_key(dim_customer, "customer_sk")
    if point_in_time:
        versions = customers.select(
            "customer_id", "customer_sk", "valid_from", "valid_to"
        )
        valid_df = join_as_of(valid_df, versions, "customer_id", "paid_at")
    else:
        valid_df = join_current(valid_df, customers, "customer_id", "customer_sk")
    valid_df = lookup(
        valid_df,
        pack_surrogate_key(dim_store, "store_sk").select("store_id", "store_sk"),
        "store_id",
    )
    return (
        sort_globally(valid_df, "date_sk", "payment_id") if by_date else valid_df
    ).select(
        surrogate_key("payment_id").alias("payment_sk"),
        "payment_id",
        "order_id",
        "date_sk",
        *map(unpack_key, ("customer_sk", "store_sk")),
        F.when(F.isnotnull("payment_method"), surrogate_key("payment_method")).alias(
            "payment_method_sk"
        ),
        "amount_paid",
        "is_refund",
    )


def _stage_times_from_status() -> dict[str, Column]:
    """Use ``updated_at`` for every stage reached after 'pending', so the days between stages are 0 or null."""
    timestamps = {
        "pending_at": F.when(F.col("status") == "pending", F.col("created_at"))
    }
    for path in ORDER_PATHS:
        for index, status in enumerate(path):
            timestamps[f"{status}_at"] = F.when(
                F.col("status").isin(*path[index:]), F.col("updated_at")
            )
    return timestamps


def fct_order_lifecycle(
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_store: DataFrame,
    dim_employee: DataFrame,
    stage_times: StageTimes = StageTimes.FROM_STATUS,
    by_date: bool = False,
) -> DataFrame:
    """Build the lifecycle fact: one row per order, with stage timestamps and the whole days between stages."""
    from_status = StageTimes(stage_times) is StageTimes.FROM_STATUS
    joined_df = _join_order_dimension_keys(
        orders, dim_customer, dim_store, dim_employee
    )
    joined_df = joined_df.withColumn("order_date_sk", date_key("created_at"))
    return (
        (
            sort_globally(joined_df, "order_date_sk", "order_id")
            if by_date
            else joined_df
        )
        .withColumns(
            _stage_times_from_status()
            if from_status
            else {"pending_at": F.col("created_at")}
        )
        .select(
            surrogate_key("order_id").alias("lifecycle_sk"),
            "order_id",
            "order_date_sk",
            *map(unpack_key, ("customer_sk", "store_sk", "employee_sk")),
            "pending_at",
            "paid_at",
            "shipped_at",
            "delivered_at",
            "cancelled_at",
            F.col("status").alias("current_status"),
            elapsed_days("paid_at", "shipped_at").alias("days_to_ship"),
            elapsed_days("shipped_at", "delivered_at").alias("days_to_deliver"),
        )
    )
