"""Streaming entry points. Each processes the files added to ``source`` since the last call and returns the result.

Calls with the same ``output`` resume from its checkpoint. Set ``every`` to a trigger interval, such as '1 minute', to
keep the stream running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.feeds import Feeds
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import landing, merges, monitor, totals
from tillhouse.streaming.batches import read_stream


def stream_ingest_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each API page exactly once and return landed and rejected counts per entity."""
    warehouse = Warehouse(spark, output)
    landing.page_landing_job(
        read_stream(Feeds(spark, source), "api_pages"), warehouse
    ).run(every)
    return landing.landing_summary(landing.landed_pages(warehouse).read())


def stream_quarantine_payments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route each payment record exactly once as valid, flagged or unrouted."""
    warehouse = Warehouse(spark, output)
    landing.payment_routing_job(
        read_stream(Feeds(spark, source), "payments"), warehouse
    ).run(every)
    return landing.routed_payments(warehouse).read()


def stream_payment_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of valid, flagged and unrouted payment records per delivery week."""
    warehouse = Warehouse(spark, output)
    monitor.payment_monitor_job(
        read_stream(Feeds(spark, source), "payments"), warehouse
    ).run(every)
    return monitor.weekly_routes(warehouse).read()


def stream_upsert_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert order records to maintain the latest state of each order."""
    warehouse = Warehouse(spark, output)
    merges.order_upsert_job(read_stream(Feeds(spark, source), "orders"), warehouse).run(
        every
    )
    state_columns = (
        "customer_id",
        "store_id",
        "status",
        "total_amount",
        "ordered_at",
        "updated_at",
    )
    return (
        merges.live_orders(warehouse)
        .read()
        .select("order_id", "record_no", *state_columns)
    )


def stream_scd2_products(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the SCD2 product history. A late-arriving record splits the validity interval it falls in."""
    warehouse = Warehouse(spark, output)
    merges.product_history_job(
        read_stream(Feeds(spark, source), "products"), warehouse
    ).run(every)
    validity_exprs = ("valid_from", "valid_to", "valid_to IS NULL AS is_current")
    history = merges.live_product_history(warehouse).read()
    return history.selectExpr(
        "product_id",
        *validity_exprs,
        "product_name",
        "category",
        "price",
        "cost",
        "is_deleted",
    )


def stream_inventory_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily stock flow per product and store, including late-arriving records and corrections."""
    warehouse = Warehouse(spark, output)
    totals.stock_flow_job(
        read_stream(Feeds(spark, source), "inventory_movements"), warehouse
    ).run(every)
    return totals.live_stock_flow(warehouse)


def stream_store_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily revenue per store from the order and order line streams."""
    feeds = Feeds(spark, source)
    warehouse = Warehouse(spark, output)
    totals.store_revenue_job(
        read_stream(feeds, "orders"), read_stream(feeds, "order_items"), warehouse
    ).run(every)
    return totals.live_store_revenue(warehouse)
