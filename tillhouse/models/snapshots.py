"""SCD Type 2 snapshots of customers and products.

A new version is created whenever a run contains a later ``updated_at``, even if no other values changed. Versions of
deleted records stay open so that historical facts keep their dimension rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.keys import version_id
from tillhouse.models.staging import stage
from tillhouse.operators import scd2
from tillhouse.operators.merge import get_superseding_rows
from tillhouse.operators.sifting import apply_bloom_filter
from tillhouse.sources.entities import HISTORY_KEYS
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.folders import Scratch
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def stage_feed_records(feeds: Feeds, entity: str) -> DataFrame:
    """Stage all feed records for an entity, keeping ``run_date`` and ``record_no``."""
    return stage(entity, feeds.records(entity), keep=["run_date", "record_no"])


def get_snapshot_updates(feeds: Feeds, entity: str) -> DataFrame:
    """Return the latest record per key and run as candidate updates to the entity's snapshot."""
    return scd2.get_latest_per_run(
        stage_feed_records(feeds, entity), HISTORY_KEYS[entity]
    )


def to_snapshot_schema(entity: str, versions: DataFrame) -> DataFrame:
    """Project versions to the snapshot schema: key, validity period, ``scd_id``, then the staged columns."""
    leading_columns = [HISTORY_KEYS[entity], "valid_from", "valid_to", "scd_id"]
    df = versions.withColumn("scd_id", version_id(HISTORY_KEYS[entity], "valid_from"))
    return df.selectExpr(
        *leading_columns,
        *(column for column in versions.columns if column not in leading_columns),
    )


def extend_snapshot(warehouse: Warehouse, entity: str, updates: DataFrame) -> Table:
    """Upsert updates from one or more runs into the stored snapshot, writing only new or changed rows."""
    table = warehouse.snapshot(entity)
    key = HISTORY_KEYS[entity]
    if table.exists():
        history = table.read().drop("scd_id")
        # Most updates duplicate the current version. Compare only keys and timestamps to avoid shuffling full rows.
        newer_df = get_superseding_rows(
            updates.select(key, "updated_at"),
            history.filter("valid_to IS NULL"),
            [key],
            ["updated_at"],
        )
        changed_keys = Scratch(warehouse.spark, "snapshot").keep(newer_df.select(key))
        upserts = scd2.get_snapshot_upserts(
            apply_bloom_filter(history, changed_keys, [key]),
            apply_bloom_filter(updates, changed_keys, [key]),
            key,
        )
    else:
        upserts = scd2.build_snapshot_history(updates, key)
    return table.upsert(to_snapshot_schema(entity, upserts))


def order_history(feeds: Feeds) -> DataFrame:
    """Build order history per change log record rather than per run, since orders change several times a day."""
    return scd2.build_history_from_log(stage_feed_records(feeds, "orders"), "order_id")
