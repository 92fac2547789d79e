"""Streaming jobs that merge changes by key: the latest state of each order and the SCD2 history of each product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.staging import stage
from tillhouse.operators.joins import lookup
from tillhouse.operators.scd2 import build_history_from_log
from tillhouse.session import cached
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import StreamJob


def live_orders(warehouse: Warehouse) -> Table:
    """Return the table holding the latest staged record for each order, as of the last batch."""
    return warehouse.state("live/orders", found_by="order_id", key=["order_id"])


def merge_order_batch(orders: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Upsert a batch of staged order records into ``live_orders``, ignoring stale and duplicate records."""
    live_orders(warehouse).upsert_newer(orders, "updated_at", label)


def order_upsert_job(records: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the job that updates ``live_orders`` from a stream of order records."""
    return StreamJob(
        "orders",
        stage("orders", records, keep=["record_no"]),
        warehouse,
        merge_order_batch,
    )


def live_product_history(warehouse: Warehouse) -> Table:
    """Return the SCD2 table of product versions and their validity intervals, as of the last batch."""
    return warehouse.state(
        "live/product_history", found_by="product_id", key=["product_id", "valid_from"]
    )


def merge_product_batch(products: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Merge staged product records into the SCD2 history in one write, so each product always has one current row.

    Only versions that are still open or end after the product's earliest incoming record are rebuilt.
    """
    table = live_product_history(warehouse)

    def upsert_history(change_log: DataFrame) -> None:
        table.upsert(
            build_history_from_log(change_log, "product_id").drop("version_no"), label
        )

    if not table.exists():
        upsert_history(products)
        return
    versions = table.current().read_matching(products, ["product_id"])
    earliest_updates = (
        products.groupBy("product_id")
        .agg(F.min("updated_at").alias("earliest"))
        .dropna()
    )
    ends_after_earliest = F.isnull("valid_to") | (F.col("valid_to") > F.col("earliest"))
    with cached(
        lookup(
            versions, earliest_updates, "product_id", "left_semi", ends_after_earliest
        )
    ) as affected:
        upsert_history(
            products.unionByName(
                affected.drop("valid_to").withColumnRenamed("valid_from", "updated_at")
            )
        )


def product_history_job(records: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the job that updates ``live_product_history`` from a stream of product records."""
    return StreamJob(
        "products",
        stage("products", records, keep=["record_no"]),
        warehouse,
        merge_product_batch,
    )
