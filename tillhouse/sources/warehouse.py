"""Storage layout of all warehouse tables under a single root directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.sources.entities import HISTORY_KEYS
from tillhouse.sources.folders import Folder, new_shared_folder
from tillhouse.sources.tables import VERSIONS_FOLDER, Table

# Most queries filter by date range, so facts are sorted by date key. The row key avoids skew on hot or null dates.
FACT_DATE_KEYS = {
    "fct_sales": "date_sk",
    "fct_payments": "date_sk",
    "fct_inventory_daily": "snapshot_date_sk",
    "fct_order_lifecycle": "order_date_sk",
}
_FACT_ROW_KEYS = {
    "fct_sales": "order_item_id",
    "fct_payments": "payment_id",
    "fct_inventory_daily": "inventory_sk",
    "fct_order_lifecycle": "order_id",
}
_STATE_PAGE_ROWS = 500


class Warehouse:
    """The stored tables under ``root``; without one, under a new folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_shared_folder(spark, "warehouse")
        )

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a table by name, in the form 'layer/table'."""
        return Table(self.spark, f"{self.root}/{name}", key, partition_by)

    def state(self, name: str, found_by: str, key: Sequence[str] = ()) -> Table:
        """Return a state table tuned for point lookups on ``found_by``: sorted by that column, with small pages."""
        sort_by = list(dict.fromkeys([found_by, *key]))
        return Table(
            self.spark,
            f"{self.root}/{name}",
            key,
            sort_by=sort_by,
            page_rows=_STATE_PAGE_ROWS,
        )

    def table_names(self) -> list[str]:
        """List the names of all tables that have been written."""
        version_dirs = Folder(self.spark, self.root).matching(f"*/*/{VERSIONS_FOLDER}")
        return [path.removesuffix(f"/{VERSIONS_FOLDER}") for path in version_dirs]

    def lake(self, entity: str) -> Table:
        """Return an entity's lake table: the latest extracted row per id, with source values as strings."""
        return self.table(f"lake/{entity}", key=["id"])

    def watermarks(self) -> Table:
        """Return the table of per-entity watermarks from which extraction resumes."""
        return self.table("lake/watermarks", key=["entity_name"])

    def raw(self, entity: str) -> Table:
        """Return the raw-layer copy of a lake table, on which the models are built."""
        return self.table(f"raw/{entity}", key=["id"])

    def cursors(self) -> Table:
        """Return the table of per-entity cursors from which the lake-to-raw load resumes."""
        return self.table("raw/cursors", key=["entity_name"])

    def is_loaded(self) -> bool:
        """Return whether all raw tables have been loaded at least once."""
        return self.cursors().exists()

    def snapshot(self, entity: str) -> Table:
        """Return the SCD Type 2 history table for customers or products."""
        return self.table(
            f"snapshots/{entity}", key=[HISTORY_KEYS[entity], "valid_from"]
        )

    def mart(self, name: str) -> Table:
        """Return a dimension, fact or quarantine table. The sales fact has a key to support incremental upserts."""
        key = ["order_item_id"] if name == "fct_sales" else []
        sort_by = (
            [FACT_DATE_KEYS[name], _FACT_ROW_KEYS[name]]
            if name in FACT_DATE_KEYS
            else []
        )
        return Table(self.spark, f"{self.root}/marts/{name}", key, sort_by=sort_by)

    def audit(self, name: str) -> Table:
        """Return an audit table of test results, rejected records or alerts."""
        return self.table(f"audit/{name}")
