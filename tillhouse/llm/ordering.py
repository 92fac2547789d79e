"""Exact global ranks and running totals, computed without sending the table or any group to a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    null_safe_join,
    materialize_for_join,
    get_shuffle_partitions,
)
from tillhouse.sources.folders import Scratch

_BUCKETS_PER_TASK = 8


def compute_running_totals(
    df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Compute global ranks and running totals, ordered by ``group``, ``lot`` (uniform on [0, 1)) and ``weight``.

    Returns two DataFrames: the input rows with a zero-based ``rank`` and an ``offset`` (the total weight of all
    preceding rows), and one row per ``group`` with its starting offset ``group_start`` and its ``group_weight``.

    To handle skew, each group is range-bucketed on ``lot`` in proportion to its row count. Only the bucket totals,
    one per group plus a few per task, go through an unpartitioned window. The input is scanned three times (twice
    for the ordering columns only) and shuffled once. Each output partition is a sorted, contiguous range of the order.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    total_rows = F.sum("count").over(Window.partitionBy())
    num_buckets = F.ceil(
        F.col("count") / total_rows * num_partitions * _BUCKETS_PER_TASK
    ).alias("pieces")
    buckets_per_group = materialize_for_join(
        df.groupBy("group").count().select("group", num_buckets), scratch
    )
    bucketed_df = null_safe_join(df, buckets_per_group, ["group"]).withColumn(
        "piece", F.floor(F.col("lot") * F.col("pieces"))
    )

    preceding_buckets = Window.orderBy("group", "piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals = scratch.keep(
        bucketed_df.groupBy("group", "piece")
        .agg(F.count("*").alias("count"), F.sum("weight").alias("weight"))
        .withColumn("rank", F.zeroifnull(F.sum("count").over(preceding_buckets)))
        .withColumn("offset", F.zeroifnull(F.sum("weight").over(preceding_buckets)))
        .withColumn(
            "task", F.floor(F.col("rank") / total_rows * num_partitions).cast("int")
        )
    )
    task_window = Window.partitionBy("task")
    task_starts = [
        F.min(name).over(task_window).alias(f"task_{name}")
        for name in ("rank", "offset")
    ]
    task_assignments = materialize_for_join(
        bucket_totals.select("group", "piece", "task", *task_starts), scratch
    )

    running_window = task_window.orderBy("group", "lot", "weight").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked_df = (
        null_safe_join(bucketed_df, task_assignments, ["group", "piece"])
        .repartitionById(num_partitions, "task")
        .select(
            *df.columns,
            (F.col("task_rank") + F.count("*").over(running_window) - 1).alias("rank"),
            (
                F.col("task_offset")
                + F.sum("weight").over(running_window)
                - F.col("weight")
            ).alias("offset"),
        )
    )
    group_totals = bucket_totals.groupBy("group").agg(
        F.min("offset").alias("group_start"), F.sum("weight").alias("group_weight")
    )
    return ranked_df, group_totals
