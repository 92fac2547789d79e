"""Skew-tolerant window calculations: rows are range-partitioned, then combined through per-range aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.folders import Scratch


def assign_range_ids(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows and add the partition id as ``_range``. Ranges have roughly equal row counts.

    Spark picks boundaries by sampling, so the result is checkpointed to keep them stable across reads and retries.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return Scratch(df.sparkSession, "ranges").keep(partitioned)


def with_running_total(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add the per-key ``running_total`` (including the current row) and ``grand_total`` of ``value_column``.

    The key and value must be non-null, and ``order_by`` must have no ties within a key.
    """
    partitioned = assign_range_ids(df, *key, *order_by)
    range_key = [*key, "_range"]
    key_window = Window.partitionBy(*key)
    range_totals = (
        partitioned.groupBy(*range_key)
        .agg(F.sum(value_column).alias("_sum"))
        .withColumn(
            "_before", F.sum("_sum").over(key_window.orderBy("_range")) - F.col("_sum")
        )
        .withColumn("grand_total", F.sum("_sum").over(key_window))
    )
    local_cumsum = F.sum(value_column).over(
        Window.partitionBy(*range_key).orderBy(*order_by)
    )
    totals = partitioned.join(range_totals, range_key).withColumn(
        "running_total", F.col("_before") + local_cumsum
    )
    return totals.drop("_range", "_sum", "_before")
