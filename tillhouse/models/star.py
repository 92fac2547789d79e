"""Connect the star schema models to their inputs, read from either raw feeds or a stored warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import dimensions, facts, inventory, snapshots
from tillhouse.models.calendar import Calendar, dim_date
from tillhouse.models.facts import StageTimes
from tillhouse.models.payments import RefundRule
from tillhouse.models.staging import stage
from tillhouse.operators import scd2
from tillhouse.sources.entities import HISTORY_KEYS
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.warehouse import Warehouse

DIMENSIONS = (
    "dim_customer",
    "dim_product",
    "dim_store",
    "dim_employee",
    "dim_payment_method",
    "dim_date",
)
FACTS = ("fct_sales", "fct_payments", "fct_inventory_daily", "fct_order_lifecycle")
MARTS = (*DIMENSIONS, *FACTS, "flagged_payments")


@dataclass(frozen=True)
class Rules:
    """Business rules applied when building the star schema."""

    calendar: Calendar = Calendar()
    refunds: RefundRule = RefundRule.TYPE_OR_SIGN
    stage_times: StageTimes = StageTimes.FROM_STATUS


class Models(ABC):
    """Base class exposing all models as lazy DataFrames. Subclasses provide the current records and history."""

    def __init__(self, spark: SparkSession, rules: Rules) -> None:
        self.spark = spark
        self.rules = rules

    @abstractmethod
    def raw(self, entity: str) -> DataFrame:
        """Return one raw row per id, with values as strings."""

    @abstractmethod
    def history(self, entity: str) -> DataFrame:
        """Return the SCD Type 2 snapshot of customers or products."""

    def ids(self, entity: str) -> DataFrame:
        """Return the distinct ``id`` values of an entity."""
        return self.raw(entity).select("id")

    def open_versions(self, entity: str) -> DataFrame:
        """Return the current version of each customer or product."""
        return self.history(entity).filter("valid_to IS NULL")

    def staged(self, entity: str) -> DataFrame:
        """Return one typed and masked row per id."""
        return stage(entity, self.raw(entity))

    def sales(self) -> DataFrame:
        """Return order lines joined to their orders."""
        return facts.sales(self.staged("order_items"), self.staged("orders"))

    def order_sales(self) -> DataFrame:
        """Return orders with revenue aggregated from their lines."""
        return facts.order_sales(self.staged("order_items"), self.staged("orders"))

    def dimension(self, name: str, current_only: bool = False) -> DataFrame:
        """Build a dimension by name. ``current_only`` excludes closed versions, which can avoid computing them."""
        get_versions = self.open_versions if current_only else self.history
        match name:
            case "dim_customer":
                return dimensions.dim_customer(get_versions("customers"))
            case "dim_product":
                return dimensions.dim_product(get_versions("products"))
            case "dim_store":
                return dimensions.dim_store(self.staged("stores"))
            case "dim_employee":
                return dimensions.dim_employee(self.staged("employees"))
            case "dim_payment_method":
                return dimensions.dim_payment_method(self.staged("payments"))
            case "dim_date":
                return dim_date(self.spark, self.rules.calendar)
        raise ValueError(
            f"there is no dimension '{name}'; the dimensions are {', '.join(DIMENSIONS)}"
        )

    def fact(
        self,
        name: str,
        get_dimension: Callable[[str], DataFrame] | None = None,
        by_date: bool = False,
    ) -> DataFrame:
        """Build a fact by name, using dimensions from ``get_dimension`` (by default, this instance's own).

        ``by_date`` returns the rows in storage order, which is much cheaper than sorting the final output.
        """
        get_dimension = get_dimension or partial(self.dimension, current_only=True)
        match name:
            case "fct_sales":
                dim_dfs = map(
                    get_dimension,
                    ("dim_customer", "dim_product", "dim_store", "dim_employee"),
                )
                return facts.fct_sales(
                    self.staged("order_items"),
                    self.staged("orders"),
                    *dim_dfs,
                    by_date=by_date,
                )
            case "fct_payments":
                dim_dfs = map(get_dimension, ("dim_customer", "dim_store"))
                staged_dfs = map(self.staged, ("payments", "orders"))
                return facts.fct_payments(
                    *staged_dfs, *dim_dfs, self.rules.refunds, by_date=by_date
                )
            case "fct_inventory_daily":
                dim_dfs = map(get_dimension, ("dim_product", "dim_store"))
                return inventory.fct_inventory_daily(
                    self.staged("inventory_movements"), *dim_dfs, by_date=by_date
                )
            case "fct_order_lifecycle":
                dim_dfs = map(
                    get_dimension, ("dim_customer", "dim_store", "dim_employee")
                )
                return facts.fct_order_lifecycle(
                    self.staged("orders"),
                    *dim_dfs,
                    self.rules.stage_times,
                    by_date=by_date,
                )
        raise ValueError(f"there is no fact '{name}'; the facts are {', '.join(FACTS)}")


class FeedModels(Models):
    """Models computed directly from the feeds, without persisting any tables."""

    def __init__(self, feeds: Feeds, rules: Rules = Rules()) -> None:
        super().__init__(feeds.spark, rules)
        self.feeds = feeds

    def raw(self, entity: str) -> DataFrame:
        return self.feeds.current(entity)

    def ids(self, entity: str) -> DataFrame:
        return self.feeds.records(entity).select("id").distinct()

    def history(self, entity: str) -> DataFrame:
        updates = snapshots.get_snapshot_updates(self.feeds, entity)
        return snapshots.to_snapshot_schema(
            entity, scd2.build_snapshot_history(updates, HISTORY_KEYS[entity])
        )

    def open_versions(self, entity: str) -> DataFrame:
        records = snapshots.stage_feed_records(self.feeds, entity)
        return snapshots.to_snapshot_schema(
            entity, scd2.open_versions(records, HISTORY_KEYS[entity])
        )


class WarehouseModels(Models):
    """Models built from a warehouse's stored raw tables and snapshots."""

    def __init__(self, warehouse: Warehouse, rules: Rules = Rules()) -> None:
        super().__init__(warehouse.spark, rules)
        self.warehouse = warehouse

    def raw(self, entity: str) -> DataFrame:
        return self.warehouse.raw(entity).read()

    def history(self, entity: str) -> DataFrame:
        return self.warehouse.snapshot(entity).read()


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame] | None:
    """Return the most recently built marts keyed by name, or None if any are missing."""
    if not all(warehouse.mart(name).exists() for name in MARTS):
        return None
    return {name: warehouse.mart(name).read() for name in MARTS}


def open_models(spark: SparkSession, source: str, rules: Rules = Rules()) -> Models:
    """Return the models for ``source``, which is either the root of a loaded warehouse or a feed directory."""
    warehouse = Warehouse(spark, source)
    if warehouse.is_loaded():
        return WarehouseModels(warehouse, rules)
    return FeedModels(Feeds(spark, source), rules)
