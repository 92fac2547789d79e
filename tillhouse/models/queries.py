"""Named query entry points for each model.

``source`` is a feed directory or, for queries that need only current records and snapshots, the root of a loaded
warehouse. Materialized models are written under ``output`` and read back from there.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import HALF_YEAR_CLOSE, RUN_TIME
from tillhouse.models import facts, inventory, payments, snapshots
from tillhouse.models.staging import stage
from tillhouse.models.star import Rules, open_models
from tillhouse.operators import scd2
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.warehouse import Warehouse


def _publish(name: str, df: DataFrame, output: str | None) -> DataFrame:
    return Warehouse(df.sparkSession, output).mart(name).replace(df).read()


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return current customers with typed columns, hashed email, and redacted phone and address."""
    return open_models(spark, source).staged("customers")


def stg_products(spark: SparkSession, source: str) -> DataFrame:
    """Return current products with cost and price as decimals."""
    return open_models(spark, source).staged("products")


def stg_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return current stores with typed columns."""
    return open_models(spark, source).staged("stores")


def stg_employees(spark: SparkSession, source: str) -> DataFrame:
    """Return current employees with typed columns and full names."""
    return open_models(spark, source).staged("employees")


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return current orders with typed amounts and stage timestamps."""
    return open_models(spark, source).staged("orders")


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return current order lines with gross revenue (price times quantity) and source-reported net revenue."""
    return open_models(spark, source).staged("order_items")


def stg_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return current payments with typed columns and a refund flag."""
    return open_models(spark, source).staged("payments")


def stg_inventory_movements(spark: SparkSession, source: str) -> DataFrame:
    """Return current inventory movements with signed quantities."""
    return open_models(spark, source).staged("inventory_movements")


def _snapshot_in_two_loads(
    entity: str, feeds: Feeds, output: str | None, cutoff_date: date
) -> DataFrame:
    warehouse = Warehouse(feeds.spark, output)
    for batch in (feeds.through(cutoff_date), feeds.after(cutoff_date)):
        snapshots.extend_snapshot(
            warehouse, entity, snapshots.get_snapshot_updates(batch, entity)
        )
    return warehouse.snapshot(entity).read()


def snapshot_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff_date: date = HALF_YEAR_CLOSE,
) -> DataFrame:
    """Write the masked customer snapshot for runs through the cutoff date, then load later runs incrementally."""
    return _snapshot_in_two_loads(
        "customers", Feeds(spark, source), output, cutoff_date
    )


def snapshot_products(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff_date: date = HALF_YEAR_CLOSE,
) -> DataFrame:
    """Write the product snapshot for runs through the cutoff date, then load later runs incrementally."""
    return _snapshot_in_two_loads("products", Feeds(spark, source), output, cutoff_date)


def customer_profile_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the periods in which a customer's segment, tier, location and deletion status were unchanged."""
    tracked_columns = ("segment", "tier", "city", "state", "is_deleted")
    return scd2.collapse_unchanged_versions(
        open_models(spark, source).history("customers"), "customer_id", tracked_columns
    )


def scd2_from_log(spark: SparkSession, source: str) -> DataFrame:
    """Build SCD Type 2 order history from the change log, including late-arriving records."""
    history = snapshots.order_history(Feeds(spark, source))
    scd_columns = (
        "valid_from",
        "valid_to",
        "version_no",
        "valid_to IS NULL AS is_current",
    )
    return history.selectExpr(
        "order_id", *scd_columns, "status", "store_id", "total_amount"
    )


def scd2_close_missing(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write employee store and role history from full loads, closing versions for employees missing from a load."""
    history = scd2.build_history_from_full_loads(
        snapshots.stage_feed_records(Feeds(spark, source), "employees"), "employee_id"
    )
    staff_df = history.select(
        "employee_id",
        "opened_on",
        "closed_on",
        "close_reason",
        "updated_at",
        "store_id",
        "role",
    )
    return Warehouse(spark, output).table("snapshots/staff").replace(staff_df).read()


def dim_customer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the customer dimension, with one row and surrogate key per version."""
    return _publish(
        "dim_customer", open_models(spark, source).dimension("dim_customer"), output
    )


def dim_product(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the product dimension, with one row and surrogate key per version."""
    return _publish(
        "dim_product", open_models(spark, source).dimension("dim_product"), output
    )


def dim_store(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Publish the store dimension."""
    return _publish(
        "dim_store", open_models(spark, source).dimension("dim_store"), output
    )


def dim_employee(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the employee dimension."""
    return _publish(
        "dim_employee", open_models(spark, source).dimension("dim_employee"), output
    )


def dim_payment_method(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the payment method dimension."""
    return _publish(
        "dim_payment_method",
        open_models(spark, source).dimension("dim_payment_method"),
        output,
    )


def fct_sales(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Publish the sales fact: one row per order line, with dimension keys and revenue."""
    return _publish("fct_sales", open_models(spark, source).fact("fct_sales"), output)


def fct_sales_as_of(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the point-in-time sales fact, using the customer and product versions valid at the time of sale."""
    models = open_models(spark, source)
    fact = facts.fct_sales_as_of(
        models.sales(),
        models.dimension("dim_customer"),
        models.dimension("dim_product"),
    )
    return _publish("fct_sales_as_of", fact, output)


def sales_discount_allocation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish line-level discount allocations, which sum exactly to each order's discount."""
    lines = facts.allocate_order_discounts(
        stg_order_items(spark, source), stg_orders(spark, source)
    )
    return _publish("sales_discount_allocation", lines, output)


def fct_payments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the payments fact: valid payments and refunds with their dimension keys."""
    return _publish(
        "fct_payments", open_models(spark, source).fact("fct_payments"), output
    )


def fct_payments_as_of(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the point-in-time payments fact, using the customer version valid at the time of payment."""
    models = open_models(spark, source)
    dimensions = map(models.dimension, ("dim_customer", "dim_store"))
    fact = facts.fct_payments(
        models.staged("payments"),
        models.staged("orders"),
        *dimensions,
        point_in_time=True,
    )
    return _publish("fct_payments_as_of", fact, output)


def fct_inventory_daily(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the inventory fact: inbound, outbound and net units per product, store and day."""
    return _publish(
        "fct_inventory_daily",
        open_models(spark, source).fact("fct_inventory_daily"),
        output,
    )


def fct_order_lifecycle(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the order lifecycle fact, with stage timestamps derived from the current status."""
    return _publish(
        "fct_order_lifecycle",
        open_models(spark, source).fact("fct_order_lifecycle"),
        output,
    )


def fct_order_lifecycle_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the order lifecycle fact, with source event timestamps and the days between stages."""
    models = open_models(spark, source, Rules(stage_times=facts.StageTimes.FROM_EVENTS))
    return _publish(
        "fct_order_lifecycle_events", models.fact("fct_order_lifecycle"), output
    )


def inventory_running(spark: SparkSession, source: str) -> DataFrame:
    """Return stock on hand per product and store at the end of each day with movements."""
    return inventory.running_stock(stg_inventory_movements(spark, source))


def stockout_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return stockout periods per product and store, with their duration in days."""
    return inventory.stockouts(stg_inventory_movements(spark, source))


def inventory_month_end(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish month-end stock on hand per product and store, including calendar months without movements."""
    return _publish(
        "inventory_month_end",
        inventory.month_end_stock(stg_inventory_movements(spark, source)),
        output,
    )


def flagged_payments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish quarantined payments. Negative amounts count as refunds, so only zero amounts are flagged."""
    return _publish(
        "flagged_payments",
        payments.flagged_payments(stg_payments(spark, source), run_time),
        output,
    )


def flagged_payments_type_only(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish quarantined payments under the stricter rule, also flagging negative amounts without a refund type."""
    flagged_df = payments.flagged_payments(
        stg_payments(spark, source), run_time, payments.RefundRule.TYPE_ONLY
    )
    return _publish("flagged_payments_type_only", flagged_df, output)


def _routed_payments(spark: SparkSession, source: str) -> DataFrame:
    raw_df = (
        open_models(spark, source)
        .raw("payments")
        .withColumn("raw_amount", F.col("amount_paid"))
    )
    return payments.route_payments(stage("payments", raw_df, keep=["raw_amount"]))


def payments_routed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all payments partitioned by route, with the raw amount string, so none are silently dropped."""
    columns = (
        "payment_id",
        "order_id",
        "amount_paid",
        "raw_amount",
        "is_refund",
        "route",
    )
    table = Warehouse(spark, output).table(
        "marts/payments_routed", partition_by=["route"]
    )
    return payments.write_routed_payments(
        _routed_payments(spark, source).select(*columns), table
    )


def payments_unrouted(spark: SparkSession, source: str) -> DataFrame:
    """Return payments excluded from both the fact and quarantine tables due to a missing or unparseable amount."""
    reason = (
        F.when(F.isnull("raw_amount"), "no_amount")
        .otherwise("unreadable_amount")
        .alias("reason")
    )
    unrouted_df = _routed_payments(spark, source).filter("route = 'unrouted'")
    return unrouted_df.select(
        "payment_id", "order_id", "customer_id", "paid_at", "raw_amount", reason
    )
