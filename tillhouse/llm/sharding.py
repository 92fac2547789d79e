"""Hilbert curve sharding, which lets a filter on any of several metadata columns skip most files.

A lexicographic sort only clusters the leading column. A Hilbert curve traverses a grid over all the columns through
adjacent cells, so each contiguous range has a compact bounding box and min/max pruning works in every dimension.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.arrays import bind_once
from tillhouse.llm.documents import (
    null_safe_join,
    materialize_for_join,
    unpack_row,
    pack_row,
)
from tillhouse.llm.expressions import (
    integer_divide,
    uniform_hash,
    with_computed_columns,
)
from tillhouse.llm.ordering import compute_running_totals
from tillhouse.sources.folders import Folder, Scratch

# The grid size is capped because a single task processes the totals of all non-empty cells.
MAX_GRID_BITS = 20


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column | None = None,
    bits: int = 5,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a contiguous zero-based ``slot`` within the shard to each row.

    Each dimension, of any sortable scalar type, is quantized into ``2 ** bits`` levels with similar row counts. Rows
    are sorted by curve index, then by a hash of ``doc_id``, and split into contiguous ranges. Without ``size``, shard
    row counts differ by at most one; with it, each shard is within one row's size of the mean. A cell may span shards,
    so a hot cell does not cause skew. Rows are returned in curve order, ready to be written.

    Null metadata maps to the lowest level, and a null or negative size counts as 0. Text is not inspected. Every row
    gets its own slot, including duplicates and null ids; ties on cell, id and size are ordered nondeterministically.
    Some shards are empty if there are fewer rows than shards, and empty input produces empty output.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= MAX_GRID_BITS:
        raise ValueError(
            f"need at least one shard, and between 1 and {MAX_GRID_BITS} bits over all dimensions"
        )
    scratch = Scratch(docs.sparkSession, "shards")
    weight = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    quantized_df = docs.select(
        pack_row(),
        F.array(*quantize_dimensions(docs, dimensions, 2**bits, scratch)).alias("cell"),
        uniform_hash("doc_id").alias("lot"),
        weight.cast("long").alias("weight"),
    )
    indexed_df = with_computed_columns(
        quantized_df, group=hilbert_index(F.col("cell"), len(dimensions), bits)
    ).drop("cell")
    ranked_df, cell_totals = compute_running_totals(indexed_df, scratch)

    total_weight = cell_totals.agg(F.sum("group_weight")).first()[0] or 1
    shard = F.least(
        integer_divide(
            F.col("offset").cast("decimal(20,0)") * num_shards, total_weight
        ),
        F.lit(num_shards - 1),
    )
    sharded_df = ranked_df.withColumn("shard", shard.cast("int"))
    first_ranks = materialize_for_join(
        sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank")), scratch
    )
    slot = F.col("rank") - F.col("first_rank")
    return unpack_row(
        null_safe_join(sharded_df, first_ranks, ["shard"]),
        curve_index="group",
        shard="shard",
        slot=slot,
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and a ``low``/``high`` struct per dimension, for data skipping."""
    bound_cols = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bound_cols)


def write_shards(sharded_df: DataFrame, folder: str, dimensions: Sequence[str]) -> None:
    """Write the output of ``hilbert_shards`` to a new folder as ``rows/shard=N`` partitions and a ``bounds`` table.

    The schema is written last, so an interrupted write cannot be read as complete. Empty shards have no folder.
    """
    spark = sharded_df.sparkSession
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{folder}/rows"
    )
    written_df = spark.read.schema(sharded_df.schema).parquet(f"{folder}/rows")
    shard_bounds(written_df, dimensions).write.parquet(f"{folder}/bounds")
    Folder(spark, folder).publish_text("schema.json", sharded_df.schema.json())


def read_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Read the rows within an inclusive (low, high) range for each given dimension. Nulls never match a range.

    Shards are pruned unless their bounds overlap every range.
    """
    schema = StructType.fromJson(
        json.loads(Folder(spark, folder).read_text("schema.json"))
    )
    df, bounds_df = spark.read.schema(schema).parquet(
        f"{folder}/rows"
    ), spark.read.parquet(f"{folder}/bounds")
    if not ranges:
        return df
    for name, (low, high) in ranges.items():
        df = df.filter(F.col(name).between(low, high))
        bounds_df = bounds_df.filter(
            (F.col(name).low <= high) & (F.col(name).high >= low)
        )
    return df.filter(
        F.col("shard").isin([row.shard for row in bounds_df.select("shard").collect()])
    )


def quantize_dimensions(
    docs: DataFrame, dimensions: Sequence[str], num_levels: int, scratch: Scratch
) -> list[Column]:
    """Return a level per dimension: the exact fraction of rows with a lower value, in steps of ``1 / num_levels``."""
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    value_counts = scratch.keep(
        docs.select(*dimensions)
        .toDF(*value_cols)
        .withColumn("axis", F.explode(F.lit(list(range(len(value_cols))))))
        .groupBy(
            "axis",
            *(
                F.when(F.col("axis") == axis, F.col(name)).alias(name)
                for axis, name in enumerate(value_cols)
            ),
        )
        .count()
        .repartitionByRange("axis", *value_cols)
        .withColumn("part", F.spark_partition_id())
    )
    axis_window = Window.partitionBy("axis")
    partition_offsets = (
        value_counts.groupBy("axis", "part")
        .agg(F.sum("count").alias("rows"))
        .withColumn(
            "before", F.sum("rows").over(axis_window.orderBy("part")) - F.col("rows")
        )
        .withColumn("all_rows", F.sum("rows").over(axis_window))
    )
    rank = (
        F.col("before")
        + F.sum("count").over(Window.partitionBy("axis", "part").orderBy(*value_cols))
        - F.col("count")
    )
    thresholds = (
        value_counts.join(partition_offsets, ["axis", "part"])
        .withColumn("level", integer_divide(rank * num_levels, F.col("all_rows")))
        .groupBy("axis", "level")
        .agg(*(F.min(name).alias(name) for name in value_cols))
        .collect()
    )

    def build_level_expr(axis: int, name: str) -> Column:
        cutoffs = sorted(
            (row for row in thresholds if row.axis == axis), key=lambda row: -row.level
        )
        return F.coalesce(
            *(
                F.when(F.col(name) >= F.lit(row[value_cols[axis]]), row.level)
                for row in cutoffs
            ),
            F.lit(0),
        )

    return [build_level_expr(axis, name) for axis, name in enumerate(dimensions)]


def hilbert_index(cell: Column, num_axes: int, bits: int) -> Column:
    """Return the Hilbert curve index of a cell, given as an array of ``num_axes`` integers below ``2 ** bits``.

    Uses Skilling's transform ("Programming the Hilbert curve", 2004): starting at the most significant bit, reflect or
    swap the lower bits, then decode the interleaved bits as a Gray code.
    """
    steps = F.array(
        *(
            F.struct(F.lit(1 << bit).alias("mask"), F.lit(axis).alias("axis"))
            for bit in reversed(range(bits))
            for axis in range(num_axes)
        )
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step.axis].bitwiseAND(step.mask) != 0

    def reflect_or_swap(point: Column, step: Column) -> Column:
        low_mask = step.mask - 1
        diff_bits = point[0].bitwiseXOR(point[step.axis]).bitwiseAND(low_mask)
        reflected = F.transform(
            point,
            lambda value, axis: value.bitwiseXOR(
                F.when(axis == 0, low_mask).otherwise(0)
            ),
        )
        swapped = F.transform(
            point,
            lambda value, axis: value.bitwiseXOR(
                F.when(axis.isin(0, step.axis), diff_bits).otherwise(0)
            ),
        )
        return F.when(is_bit_set(point, step), reflected).otherwise(swapped)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + (index + is_bit_set(point, step).cast("int")) % 2

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    return bind_once(
        F.aggregate(steps, cell.cast("array<int>"), reflect_or_swap), decode_gray_code
    )
