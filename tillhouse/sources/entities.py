"""Definitions and source schemas for the eight ERP entities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from tillhouse.functions.readers import ColumnKind

PAGES_SCHEMA = "page_id BIGINT, entity STRING, request_cursor STRING, http_status INT, fetched_at TIMESTAMP_NTZ, body STRING"
WATERMARKS_SCHEMA = (
    "entity_name STRING, last_updated_at TIMESTAMP_NTZ, last_run_at TIMESTAMP_NTZ"
)


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns required by the models."""


@dataclass(frozen=True)
class Entity:
    """Schema definition for a source entity. All source columns arrive as strings.

    ``own_columns`` maps entity-specific columns to logical types, and ``parents`` maps foreign keys to the entities
    they reference. Each run delivers only changed records for an ``incremental`` entity, and a full extract otherwise.
    """

    name: str
    own_columns: Mapping[str, ColumnKind]
    parents: Mapping[str, str] = field(default_factory=dict)
    incremental: bool = True

    @property
    def kinds(self) -> dict[str, ColumnKind]:
        """The logical type of each source column, including the three columns common to all entities."""
        return {
            "id": ColumnKind.TEXT,
            **self.own_columns,
            "created_at": ColumnKind.TIME,
            "updated_at": ColumnKind.TIME,
        }

    @property
    def columns(self) -> list[str]:
        """The names of all source columns."""
        return list(self.kinds)

    @property
    def feed_schema(self) -> str:
        """The schema of the entity's feed, as a DDL string."""
        return ", ".join(
            [
                *(f"{column} STRING" for column in self.columns),
                "run_date DATE",
                "record_no BIGINT",
            ]
        )

    def require_columns(
        self, actual_columns: Iterable[str], also: Iterable[str] = ()
    ) -> None:
        """Raise ``MissingColumnsError`` unless ``actual_columns`` includes all source columns and those in ``also``."""
        missing = sorted({*self.columns, *also}.difference(actual_columns))
        if missing:
            raise MissingColumnsError(
                f"source table '{self.name}' lacks the column(s) {', '.join(missing)}"
            )


CUSTOMERS = Entity(
    "customers",
    {
        "first_name": ColumnKind.TEXT,
        "last_name": ColumnKind.TEXT,
        "email": ColumnKind.TEXT,
        "phone": ColumnKind.TEXT,
        "segment": ColumnKind.TEXT,
        "tier": ColumnKind.TEXT,
        "address": ColumnKind.TEXT,
        "city": ColumnKind.TEXT,
        "state": ColumnKind.TEXT,
        "is_deleted": ColumnKind.FLAG,
        "effective_from": ColumnKind.TIME,
    },
)
PRODUCTS = Entity(
    "products",
    {
        "name": ColumnKind.TEXT,
        "sku": ColumnKind.TEXT,
        "category": ColumnKind.TEXT,
        "sub_category": ColumnKind.TEXT,
        "brand": ColumnKind.TEXT,
        "supplier": ColumnKind.TEXT,
        "cost_price": ColumnKind.MONEY,
        "selling_price": ColumnKind.MONEY,
        "is_deleted": ColumnKind.FLAG,
        "effective_from": ColumnKind.TIME,
    },
)
STORES = Entity(
    "stores",
    {
        "name": ColumnKind.TEXT,
        "city": ColumnKind.TEXT,
        "state": ColumnKind.TEXT,
        "address": ColumnKind.TEXT,
        "phone": ColumnKind.TEXT,
        "manager_name": ColumnKind.TEXT,
        "opened_date": ColumnKind.DATE,
    },
    incremental=False,
)
EMPLOYEES = Entity(
    "employees",
    {
        "store_id": ColumnKind.TEXT,
        "first_name": ColumnKind.TEXT,
        "last_name": ColumnKind.TEXT,
        "email": ColumnKind.TEXT,
        "role": ColumnKind.TEXT,
        "hired_date": ColumnKind.DATE,
        "is_deleted": ColumnKind.FLAG,
    },
    parents={"store_id": "stores"},
    incremental=False,
)
ORDERS = Entity(
    "orders",
    {
        "customer_id": ColumnKind.TEXT,
        "store_id": ColumnKind.TEXT,
        "employee_id": ColumnKind.TEXT,
        "status": ColumnKind.TEXT,
        "discount_code": ColumnKind.TEXT,
        "discount_amount": ColumnKind.MONEY,
        "total_amount": ColumnKind.MONEY,
        "ordered_at": ColumnKind.TIME,
        "paid_at": ColumnKind.TIME,
        "shipped_at": ColumnKind.TIME,
        "delivered_at": ColumnKind.TIME,
        "cancelled_at": ColumnKind.TIME,
    },
    parents={
        "customer_id": "customers",
        "store_id": "stores",
        "employee_id": "employees",
    },
)
ORDER_ITEMS = Entity(
    "order_items",
    {
        "order_id": ColumnKind.TEXT,
        "product_id": ColumnKind.TEXT,
        "quantity": ColumnKind.COUNT,
        "unit_price": ColumnKind.MONEY,
        "discount_pct": ColumnKind.PERCENT,
        "line_total": ColumnKind.MONEY,
    },
    parents={"order_id": "orders", "product_id": "products"},
)
PAYMENTS = Entity(
    "payments",
    {
        "order_id": ColumnKind.TEXT,
        "customer_id": ColumnKind.TEXT,
        "payment_method_id": ColumnKind.TEXT,
        "amount_paid": ColumnKind.MONEY,
        "currency": ColumnKind.TEXT,
        "status": ColumnKind.TEXT,
        "payment_type": ColumnKind.TEXT,
        "paid_at": ColumnKind.TIME,
    },
    parents={"order_id": "orders", "customer_id": "customers"},
)
INVENTORY_MOVEMENTS = Entity(
    "inventory_movements",
    {
        "product_id": ColumnKind.TEXT,
        "store_id": ColumnKind.TEXT,
        "movement_type": ColumnKind.TEXT,
        "quantity": ColumnKind.COUNT,
        "reference_id": ColumnKind.TEXT,
        "reference_type": ColumnKind.TEXT,
        "moved_at": ColumnKind.TIME,
    },
    parents={"product_id": "products", "store_id": "stores"},
)

ENTITIES = {
    entity.name: entity
    for entity in (
        CUSTOMERS,
        PRODUCTS,
        STORES,
        EMPLOYEES,
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        INVENTORY_MOVEMENTS,
    )
}
INCREMENTAL = tuple(name for name, entity in ENTITIES.items() if entity.incremental)

# Entities with history tracking, mapped to their key column in staging and downstream layers.
HISTORY_KEYS = {"customers": "customer_id", "products": "product_id"}
