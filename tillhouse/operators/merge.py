"""Deduplication by key and upserts into a table. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def sort_globally(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows and sort each partition, so that each output file covers one range."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def latest_first_order(time_column: str = "changed_at") -> list[Column]:
    """Return the sort order that ranks an id's records latest first. Null timestamps sort last, as the earliest."""
    return [F.desc(time_column), F.desc("record_no")]


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows for each key in the given order.

    Spark also applies the row number limit before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key exists in the batch. No shuffle is needed if the batch is small."""
    return _null_safe_join(target, batch, key, "left_semi")


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with the batch rows inserted, replacing rows with the same key. Batch keys must be unique."""
    return union_all(
        [_null_safe_join(target, batch, key, "left_anti"), batch], fill_missing=True
    )


def get_superseding_rows(
    batch: DataFrame, target: DataFrame, key: Sequence[str], rank_by: Sequence[str]
) -> DataFrame:
    """Return each key's top batch row by ``rank_by``, unless a target row ranks at least as high.

    Nulls rank lowest. Target and batch rows are ranked together in a single shuffle.
    """
    target_ranks = target.select(
        *dict.fromkeys([*key, *rank_by]), F.lit(True).alias("_held")
    )
    top_rows = first_per_key(
        union_all([batch, target_ranks], fill_missing=True),
        key,
        [*map(F.desc, [*rank_by, "_held"])],
    )
    return top_rows.filter("_held IS NULL").drop("_held")


def detect_changes(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows that are new or differ from the target, with ``change_kind`` 'insert' or 'update'."""
    row_struct = F.struct(*batch.columns)
    target_row = F.col("_held")
    return (
        _null_safe_join(batch, target, key, "left", row_struct.alias("_held"))
        .filter(~target_row.eqNullSafe(row_struct))
        .select(
            *batch.columns,
            F.when(target_row.isNull(), "insert")
            .otherwise("update")
            .alias("change_kind"),
        )
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, *columns: Column
) -> DataFrame:
    aliased_right = right.select(
        *(F.col(name).alias(f"_other_{name}") for name in key), *columns
    )
    return left.join(
        aliased_right, [F.equal_null(name, f"_other_{name}") for name in key], how
    )
