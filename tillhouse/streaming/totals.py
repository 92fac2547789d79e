"""Streaming jobs that incrementally maintain daily totals, counting only the latest record for each id.

State tables hold the latest record per id. Each batch first upserts its newer records there, then adjusts the totals by
the delta between the replaced and newly written rows. Every write is tagged with the batch label, so if the job stops
between writes, the replay skips those already committed and computes the same delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import TOTAL_TYPE, units_in, units_out
from tillhouse.models.facts import sales
from tillhouse.models.staging import stage
from tillhouse.operators.merge import upsert
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.tables import Table, Version
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import StreamJob, apply_totals_delta

_STOCK_KEY = ["snapshot_date", "product_id", "store_id"]
_ORDER_COLUMNS = ["order_id", "store_id", "ordered_at", "updated_at", "record_no"]
_LINE_COLUMNS = [
    "order_item_id",
    "order_id",
    "net_revenue",
    "created_at",
    "updated_at",
    "record_no",
]


def _stock_table(warehouse: Warehouse) -> Table:
    return warehouse.state("live/stock_flow", found_by="product_id", key=_STOCK_KEY)


def live_stock_flow(warehouse: Warehouse) -> DataFrame:
    """Return movement counts and quantities per day, product and store, as of the last batch."""
    return _stock_table(warehouse).read().filter("movements > 0")


def _to_stock_deltas(movements: DataFrame) -> DataFrame:
    return movements.select(
        F.to_date("movement_date").alias("snapshot_date"),
        "product_id",
        "store_id",
        F.lit(1).cast("long").alias("movements"),
        units_in("quantity").alias("quantity_in"),
        units_out("quantity").alias("quantity_out"),
        F.zeroifnull("quantity").cast("long").alias("net_quantity"),
    ).dropna(subset=_STOCK_KEY)


def apply_movement_batch(
    movements: DataFrame, warehouse: Warehouse, label: str
) -> None:
    """Add the batch's newer movements to the daily totals and subtract the records they replace."""
    state = warehouse.state(
        "live/stock_flow_movements", found_by="movement_id", key=["movement_id"]
    )
    previous_version, upserted = state.upsert_newer(
        movements, "updated_at", label
    ).last_write()
    replaced = previous_version.read_matching(upserted)
    apply_totals_delta(
        _stock_table(warehouse),
        _to_stock_deltas(replaced),
        _to_stock_deltas(upserted),
        label,
    )


def stock_flow_job(records: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the job that updates ``live_stock_flow`` from a stream of movement records."""
    movements = stage("inventory_movements", records, keep=["record_no"]).select(
        "movement_id",
        "product_id",
        "store_id",
        "quantity",
        "movement_date",
        "updated_at",
        "record_no",
    )
    return StreamJob("stock_flow", movements, warehouse, apply_movement_batch)


def _revenue_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/store_revenue", key=["sale_date", "store_id"])


def live_store_revenue(warehouse: Warehouse) -> DataFrame:
    """Return line counts and net revenue per day and store, as of the last batch. Orphan lines have a null store."""
    return _revenue_table(warehouse).read().filter("lines > 0")


def _to_revenue_deltas(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return (
        sales(lines, orders.drop("record_no"))
        .filter("sale_time IS NOT NULL")
        .select(
            F.to_date("sale_time").alias("sale_date"),
            "store_id",
            F.lit(1).cast("long").alias("lines"),
            F.zeroifnull("net_revenue").cast(TOTAL_TYPE).alias("revenue"),
        )
    )


def apply_sales_batch(batch: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Update totals for lines that changed or whose order changed: subtract the old values and add the new ones."""
    order_key = ["order_id"]
    line_key = ["order_item_id"]
    updates_by_entity = {
        "orders": (
            order_key,
            batch.filter("order_item_id IS NULL").select(*_ORDER_COLUMNS),
        ),
        "lines": (
            line_key,
            batch.filter("order_item_id IS NOT NULL").select(*_LINE_COLUMNS),
        ),
    }

    def upsert_state(entity: str) -> tuple[Version, DataFrame]:
        key, records = updates_by_entity[entity]
        state = warehouse.state(
            f"live/store_revenue_{entity}", found_by=key[0], key=key
        )
        return state.upsert_newer(records, "updated_at", label).last_write()

    write_results = run_concurrently(warehouse.spark, upsert_state, updates_by_entity)
    (previous_orders, new_orders), (previous_lines, new_lines) = (
        write_results["orders"],
        write_results["lines"],
    )
    # Lines are keyed by their own id, so a narrow secondary index maps each order to every line it has ever had.
    order_index = warehouse.state(
        "live/store_revenue_lines_by_order", found_by="order_id"
    )
    previous_index, _ = order_index.append(
        new_lines.select(*order_key, *line_key).dropna(), label
    ).last_write()

    def update_totals(lines: DataFrame, orders: DataFrame) -> None:
        after = _to_revenue_deltas(
            upsert(lines, new_lines, line_key), upsert(orders, new_orders, order_key)
        )
        apply_totals_delta(
            _revenue_table(warehouse), _to_revenue_deltas(lines, orders), after, label
        )

    if not previous_lines.commits:
        update_totals(new_lines.limit(0), new_orders.limit(0))
        return
    changed_order_line_keys = previous_index.read_matching(
        new_orders, order_key
    ).select(*line_key)
    with (
        cached(
            changed_order_line_keys.union(new_lines.select(*line_key))
        ) as affected_line_keys,
        cached(previous_lines.read_matching(affected_line_keys)) as lines,
        cached(previous_orders.read_matching(lines.union(new_lines))) as orders,
    ):
        update_totals(lines, orders)


def store_revenue_job(
    order_records: DataFrame, line_records: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build the job that updates ``live_store_revenue`` from the order and order line streams.

    The streams share one checkpoint, so an order may arrive before or after its lines.
    """
    orders = stage("orders", order_records, keep=["record_no"]).select(*_ORDER_COLUMNS)
    lines = stage("order_items", line_records, keep=["record_no"]).select(
        *_LINE_COLUMNS
    )
    combined = lines.unionByName(orders, allowMissingColumns=True)
    return StreamJob("store_revenue", combined, warehouse, apply_sales_batch)
