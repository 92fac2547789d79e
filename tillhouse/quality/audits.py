"""Source data audits: unparseable values, duplicate keys, orphaned foreign keys and amounts that do not reconcile."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import struct_of
from tillhouse.functions.measures import TOTAL_TYPE, difference
from tillhouse.functions.readers import ColumnKind, parse_column
from tillhouse.models.star import Models
from tillhouse.operators.joins import find_orphans
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.feeds import union_entities
from tillhouse.sources.literals import create_literal_df


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's ``row_count`` and the column's ``null_count``, in a single pass."""
    non_null_counts = F.map_from_arrays(
        F.lit(df.columns), F.array(*map(F.count, df.columns))
    )
    return (
        df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("row_count", F.explode("filled").alias("column_name", "value_count"))
        .select(
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("value_count")).alias("null_count"),
        )
    )


def cast_rejects(entity: str, records: DataFrame) -> DataFrame:
    """Return one row per record and typed column whose non-null value fails to parse and becomes null in staging."""
    rejects = [
        F.when(
            parse_column(kind, column).isNull(),
            struct_of(
                column_name=F.lit(column),
                expected_kind=F.lit(kind.value),
                raw_value=column,
            ),
        )
        for column, kind in ENTITIES[entity].kinds.items()
        if kind is not ColumnKind.TEXT
    ]
    return (
        records.select("record_no", "id", F.inline(F.array(*rejects)))
        .filter("raw_value IS NOT NULL")
        .select("record_no", "column_name", "id", "expected_kind", "raw_value")
        .distinct()
    )


def extract_record_content(entity: str, records: DataFrame) -> DataFrame:
    """Return each feed row with a ``content`` array of all its source values except ``id`` and ``updated_at``."""
    value_columns = [
        column
        for column in ENTITIES[entity].columns
        if column not in ("id", "updated_at")
    ]
    return records.select(
        "id", "record_no", "changed_at", F.array(*value_columns).alias("content")
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return the ids that occur more than once per ``entity``, given the unioned ``extract_record_content`` results.

    ``has_conflict`` flags content that changed without a new change timestamp, which snapshots cannot detect. The raw
    values are compared directly and shuffled once. Rows are aggregated per record and per content, then per change
    timestamp, then per id, so a hot id is never concentrated in a single task.
    """
    change_key = ["entity", "id", "changed_at"]
    is_record_group = F.isnull("content")
    return (
        records.groupingSets(
            [[*change_key, "record_no"], [*change_key, "content"]],
            *change_key,
            "record_no",
            "content",
        )
        .count()
        .groupBy(*change_key)
        .agg(
            F.sum(F.when(is_record_group, F.col("count"))).alias("row_count"),
            F.count_if(is_record_group).alias("records"),
            (F.count("content") > 1).alias("differ"),
        )
        .groupBy("entity", "id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("records").alias("records"),
            F.count("changed_at").alias("change_times"),
            F.bool_or(F.col("differ") & F.isnotnull("changed_at")).alias(
                "has_conflict"
            ),
        )
        .filter("row_count > 1")
    )


def count_foreign_key_violations(models: Models) -> DataFrame:
    """For each foreign key column, count the rows where it is null or references a nonexistent id.

    Rows are aggregated by value before the join, so a hot id is looked up only once.
    """
    foreign_keys = {
        name: entity.parents for name, entity in ENTITIES.items() if entity.parents
    }
    parents = sorted(
        {parent for columns in foreign_keys.values() for parent in columns.values()}
    )

    def unpivot_foreign_keys(entity: str) -> DataFrame:
        entries = [
            struct_of(column_name=F.lit(column), parent=F.lit(parent), id=column)
            for column, parent in foreign_keys[entity].items()
        ]
        return models.raw(entity).select(F.inline(F.array(*entries)))

    parent_ids = (
        union_entities(models.ids, parents)
        .toDF("parent", "id")
        .withColumn("found", F.lit(True))
    )
    zero_counts = create_literal_df(
        models.spark,
        (
            {"entity": entity, "column_name": column, "count": 0}
            for entity in foreign_keys
            for column in foreign_keys[entity]
        ),
        "entity STRING, column_name STRING, count BIGINT",
    )
    row_count = F.col("count")
    is_orphan = F.isnotnull("id") & F.isnull("found")
    return (
        union_entities(unpivot_foreign_keys, foreign_keys)
        .groupBy("entity", "column_name", "parent", "id")
        .count()
        .join(parent_ids, ["id", "parent"], "left")
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("entity", "column_name")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            F.sum(F.when(F.isnull("id"), row_count).otherwise(0)).alias("null_rows"),
            F.sum(F.when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def find_orphan_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order lines with no matching order, which indicate that the two source tables are out of sync."""
    reason = F.when(F.isnull("order_id"), "no_order_id").otherwise("unknown_order")
    lines = find_orphans(order_items, orders, "order_id")
    return lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        "created_at",
        "net_revenue",
        reason.alias("reason"),
    )


def line_total_mismatches(
    order_items: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return the order lines whose total is negative or differs from the expected total by more than ``tolerance``.

    The expected total is computed from price, quantity and discount.
    """
    expected = F.round(
        F.col("gross_revenue") * (100 - F.zeroifnull("discount_pct")) * Decimal("0.01"),
        2,
    )
    issue = (
        F.when(F.col("line_total") < 0, "negative")
        .when(F.col("difference") < -tolerance, "too_low")
        .when(F.col("difference") > tolerance, "too_high")
    )
    return (
        order_items.select(
            "order_item_id",
            "order_id",
            "line_total",
            expected.cast(TOTAL_TYPE).alias("expected_total"),
        )
        .withColumn("difference", difference("line_total", "expected_total"))
        .withColumn("issue", issue)
        .filter("issue IS NOT NULL")
    )
