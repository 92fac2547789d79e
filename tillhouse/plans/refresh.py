"""Incremental refresh of the sales fact table from the feeds, rebuilding only the order lines affected by new runs.

Two state tables replace the history of the order and order line feeds, so only their new runs are read:

- ``refresh/lines`` holds the fact rows with lineage columns identifying their parents and source record. A single
  scan, without a shuffle, finds the lines affected by a run and their previous values.
- ``refresh/orders`` holds each order's current record, sorted by id.

Each version of the three tables is labelled with its watermark, the last run it covers. The fact table is written first
and the lines last, so the watermarks show how far an interrupted refresh got, and it can simply be rerun.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models import facts
from tillhouse.models.staging import stage
from tillhouse.models.star import FeedModels
from tillhouse.operators.joins import semi_join, lookup
from tillhouse.operators.merge import (
    detect_changes,
    first_per_key,
    latest_first_order,
    union_all,
)
from tillhouse.plans.publish import publish_marts
from tillhouse.sources.feeds import Feeds, union_entities
from tillhouse.sources.folders import Scratch
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

_DIMENSIONS = ("dim_customer", "dim_product", "dim_store", "dim_employee")
_ID_COLUMNS = {
    "order_items": "order_item_id",
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "stores": "store_id",
    "employees": "employee_id",
}
# Full loads repeat every id, but these surrogate keys change only when a store or employee first appears.
_STABLE_SURROGATE_KEYS = {"stores": "store_sk", "employees": "employee_sk"}
_RANK_COLUMNS = ("updated_at", "record_no")
_REQUIRED_COLUMNS = {
    "order_items": (
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "gross_revenue",
        "net_revenue",
        "created_at",
    ),
    "orders": (
        "customer_id",
        "store_id",
        "employee_id",
        "ordered_at",
        "discount_amount",
    ),
}
_LINEAGE_COLUMNS = (
    "customer_id",
    "product_id",
    "store_id",
    "employee_id",
    "created_at",
    *_RANK_COLUMNS,
)


class _RefreshTables(NamedTuple):
    """The tables written by a refresh, in write order."""

    fact: Table
    orders: Table
    lines: Table


def build_sales(feeds: Feeds, warehouse: Warehouse, through: date) -> Table:
    """Rebuild ``fct_sales`` from all runs up to and including ``through``, and write the refresh state tables."""
    tables = _get_refresh_tables(warehouse)
    feeds = feeds.through(through).verified(_ID_COLUMNS)
    label = through.isoformat()
    orders = tables.orders.replace(_get_latest_records(feeds, "orders"), label).read()
    lines = tables.lines.replace(
        _build_sales_with_lineage(
            _get_latest_records(feeds, "order_items"), orders, feeds
        ),
        label,
    ).read()
    return tables.fact.replace(lines.drop(*_LINEAGE_COLUMNS), label)


def refresh_sales(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Merge unprocessed runs into ``fct_sales``, producing the same table as a full rebuild.

    Returns the changed rows with their ``change_kind``, and also writes them to ``audit/sales_changes``. Call this
    only after a run has been fully delivered, since runs are never reprocessed.
    """
    tables = _get_refresh_tables(warehouse)
    labels = [table.current().label if table.exists() else None for table in tables]
    if None in labels or labels != sorted(labels, reverse=True):
        raise ValueError(
            f"{tables.fact.path} does not say which runs it covers; make it with build_sales first"
        )
    fact_watermark, _, lines_watermark = map(date.fromisoformat, labels)
    through = (
        feeds.verified(_ID_COLUMNS).after(fact_watermark).last_run(_ID_COLUMNS)
        or fact_watermark
    )
    if lines_watermark < fact_watermark < through:
        _merge_runs(feeds, warehouse, lines_watermark, fact_watermark)
        lines_watermark = fact_watermark
    changes = _merge_runs(feeds, warehouse, lines_watermark, through)
    publish_marts(warehouse)
    return changes


def _get_refresh_tables(warehouse: Warehouse) -> _RefreshTables:
    return _RefreshTables(
        fact=warehouse.mart("fct_sales"),
        orders=warehouse.state("refresh/orders", found_by="order_id", key=["order_id"]),
        lines=warehouse.table("refresh/lines", key=["order_item_id"]),
    )


def _merge_runs(
    feeds: Feeds, warehouse: Warehouse, after: date, through: date
) -> DataFrame:
    """Merge the runs in (``after``, ``through``] into the fact and state tables, and return the changed rows.

    Each step is checkpointed, so Spark knows its actual size and does not shuffle a large table to join a small one.
    """
    tables = _get_refresh_tables(warehouse)
    scratch = Scratch(feeds.spark, "refresh")
    label = through.isoformat()
    runs = feeds.after(after).through(through)
    incoming_ids = scratch.keep(
        union_entities(
            lambda entity: runs.records(entity).select("id"), _ID_COLUMNS
        ).distinct()
    )
    affected_lines = scratch.keep(_touched(tables.lines.read(), incoming_ids))
    lines = scratch.keep(_get_latest_records(runs, "order_items", affected_lines))
    incoming_order_ids = _select_entity_ids(incoming_ids, "orders")
    stored_orders = tables.orders.current().read_matching(
        lines.select("order_id").union(incoming_order_ids)
    )
    orders = scratch.keep(_get_latest_records(runs, "orders", stored_orders))
    rebuilt_lines = scratch.keep(
        _build_sales_with_lineage(lines, orders, feeds.through(through))
    )

    changed_rows = detect_changes(
        affected_lines.drop(*_LINEAGE_COLUMNS),
        rebuilt_lines.drop(*_LINEAGE_COLUMNS),
        tables.fact.key,
    )
    changes = warehouse.audit("sales_changes").replace(changed_rows).read()
    tables.fact.upsert(changes.drop("change_kind"), label)
    tables.orders.upsert(semi_join(orders, incoming_order_ids, "order_id"), label)
    tables.lines.upsert(rebuilt_lines, label)
    return changes


def _get_latest_records(runs: Feeds, entity: str, *stored: DataFrame) -> DataFrame:
    """Return the latest record for each id across the given runs and the records stored from earlier runs."""
    incoming = stage(entity, runs.records(entity), keep=["record_no"])
    records = union_all(
        df.select(_ID_COLUMNS[entity], *_REQUIRED_COLUMNS[entity], *_RANK_COLUMNS)
        for df in (incoming, *stored)
    )
    return first_per_key(
        records, [_ID_COLUMNS[entity]], latest_first_order("updated_at")
    )


def _build_sales_with_lineage(
    lines: DataFrame, orders: DataFrame, feeds: Feeds
) -> DataFrame:
    dimensions = (
        FeedModels(feeds).dimension(name, current_only=True) for name in _DIMENSIONS
    )
    return facts.fct_sales(
        lines, orders.drop(*_RANK_COLUMNS), *dimensions, keep=_LINEAGE_COLUMNS
    )


def _select_entity_ids(incoming_ids: DataFrame, entity: str) -> DataFrame:
    return incoming_ids.filter(F.col("entity") == entity).select(
        F.col("id").alias(_ID_COLUMNS[entity])
    )


def _touched(lines: DataFrame, incoming_ids: DataFrame) -> DataFrame:
    """Return the stored lines whose own id or any parent id is in ``incoming_ids``. False positives are harmless."""
    flagged = lines
    for entity, column in _ID_COLUMNS.items():
        may_change = (
            F.isnull(_STABLE_SURROGATE_KEYS[entity])
            if entity in _STABLE_SURROGATE_KEYS
            else None
        )
        flagged = lookup(
            flagged,
            _select_entity_ids(incoming_ids, entity).withColumn(entity, F.lit(True)),
            column,
            where=may_change,
        )
    return flagged.filter(F.coalesce(*_ID_COLUMNS)).select(*lines.columns)
