"""Staging models: parse raw strings into typed columns, apply warehouse column names and mask customer contact data.

Staging is a projection, so it works the same way on current records, full feeds and streams, and Spark prunes any
columns that are not used downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import masking
from tillhouse.functions.readers import ColumnKind, parse_column
from tillhouse.models.payments import is_refund
from tillhouse.sources.entities import ENTITIES

# Source-to-warehouse column renames for each entity.
_COLUMN_RENAMES = {
    "customers": {"id": "customer_id"},
    "products": {
        "id": "product_id",
        "name": "product_name",
        "cost_price": "cost",
        "selling_price": "price",
    },
    "stores": {"id": "store_id", "name": "store_name"},
    "employees": {"id": "employee_id", "hired_date": "hire_date"},
    "orders": {"id": "order_id"},
    "order_items": {"id": "order_item_id"},
    "payments": {"id": "payment_id", "payment_method_id": "payment_method"},
    "inventory_movements": {"id": "movement_id", "moved_at": "movement_date"},
}


def stage(entity: str, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one staged row per raw row, appending the raw columns in ``keep``. Unparseable values become null."""
    source = ENTITIES[entity]
    source.require_columns(raw_df.columns, also=keep)
    typed_columns = {
        name: parse_column(kind, name)
        for name, kind in source.kinds.items()
        if kind is not ColumnKind.TEXT
    }
    if "changed_at" in raw_df.columns:
        typed_columns["updated_at"] = F.col("changed_at")
    replacements = _column_replacements(entity)
    columns = [
        column for name in source.columns for column in replacements.get(name, [name])
    ]
    return (
        raw_df.withColumns(typed_columns)
        .select(*columns, *keep)
        .withColumnsRenamed(_COLUMN_RENAMES[entity])
    )


def gross_revenue() -> Column:
    """Return the revenue of a typed order line before discounts."""
    return (F.col("unit_price") * F.col("quantity")).alias("gross_revenue")


def _column_replacements(entity: str) -> dict[str, list[Column | str]]:
    """Map source columns to replacement expressions that mask them or append derived columns."""
    match entity:
        case "customers":
            short_name = masking.initial_and_surname("first_name", "last_name")
            email_hash = masking.email_hash("email")
            email_domain = masking.email_domain("email")
            return {
                "last_name": ["last_name", short_name.alias("customer_name")],
                "email": [
                    email_hash.alias("email_hash"),
                    email_domain.alias("email_domain"),
                ],
                "phone": [F.lit(masking.REDACTED).alias("phone")],
                "address": [F.lit(masking.REDACTED).alias("address")],
            }
        case "employees":
            return {
                "last_name": [
                    "last_name",
                    F.concat("first_name", F.lit(" "), "last_name").alias(
                        "employee_name"
                    ),
                ]
            }
        case "order_items":
            return {
                "line_total": [
                    "line_total",
                    gross_revenue(),
                    F.col("line_total").alias("net_revenue"),
                ]
            }
        case "payments":
            return {"payment_type": ["payment_type", is_refund().alias("is_refund")]}
    return {}
