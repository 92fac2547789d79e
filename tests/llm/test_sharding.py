from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_columns_preserved,
    assert_native_plan,
    documents,
    make_edge_case_rows,
    get_physical_plan,
)
from tillhouse.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    read_shards,
    shard_bounds,
    write_shards,
)


def assert_contiguous_slots(rows) -> None:
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sorted_rows)
    )
    shard_sizes = Counter(row.shard for row in sorted_rows)
    assert [row.slot for row in sorted_rows] == [
        slot for count in shard_sizes.values() for slot in range(count)
    ]


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells_df = spark.createDataFrame(
        pa.table({"cell": list(product(range(2**bits), repeat=axes))})
    )
    curve = sorted(
        cells_df.select(hilbert_index(F.col("cell"), axes, bits), "cell").collect()
    )
    assert [index for index, _ in curve] == list(range(2 ** (axes * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell)) == 1
        for prev, curr in pairwise(curve)
    )


def test_filter_on_either_dimension_prunes_most_shards(spark):
    skewed_size_expr = "pow(1.01, pmod(hash(id), 999)) AS size"
    df = spark.range(8000).selectExpr(
        "id AS doc_id", "md5(string(id)) AS host", skewed_size_expr
    )
    bounds = shard_bounds(
        hilbert_shards(df, ["host", "size"], 64), ["host", "size"]
    ).collect()
    assert {shard.rows for shard in bounds} == {125}
    for column, value in (("host", "5"), ("host", "b"), ("size", 2.0), ("size", 900.0)):
        assert (
            0
            < sum(shard[column].low <= value <= shard[column].high for shard in bounds)
            <= 16
        )


def test_range_query_returns_all_matches_and_prunes_partitions(spark, tmp_path):
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id", "id % 40 AS x", "nullif(id div 40, 0) AS y"
    )
    write_shards(hilbert_shards(grid_df, ["x", "y"], 16), str(tmp_path), ["x", "y"])
    assert read_shards(spark, str(tmp_path)).count() == 1600

    filtered_df = read_shards(spark, str(tmp_path), {"x": (22, 27), "y": (0, 6)})
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        40 * y + x for y in range(1, 7) for x in range(22, 28)
    ]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() <= 3


def test_skewed_key_is_balanced_across_tasks_and_shards(spark):
    df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 > 0, 0, id % 50) AS source", "id % 100 AS bytes"
    )
    sharded_df = hilbert_shards(df, ["source"], 7, size=F.col("bytes"))
    actual = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_native_plan(sharded_df)
    assert_contiguous_slots(actual)
    assert (
        get_physical_plan(sharded_df).count("- Exchange") == 1
        and max(Counter(row.task for row in actual).values()) < 1000
    )
    mean_bytes = sum(row.bytes for row in actual) / 7
    assert all(
        abs(sum(row.bytes for row in actual if row.shard == shard) - mean_bytes) < 100
        for shard in range(7)
    )


@pytest.mark.parametrize("shards", [4, 40])
def test_handles_edge_case_rows(spark, shards):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True).withColumn(
        "SHARD", F.lit("replaced")
    )
    actual = hilbert_shards(docs_df, ["source", "lang", "n_chars"], shards).collect()
    assert_columns_preserved(actual)
    assert_contiguous_slots(actual)
    shard_sizes = [sum(row.shard == shard for row in actual) for shard in range(shards)]
    assert (
        sum(shard_sizes) == len(make_edge_case_rows())
        and max(shard_sizes) - min(shard_sizes) == 1
    )
    assert {
        row.curve_index for row in actual if row.doc_id is None and row.text is None
    } == {0}


def test_handles_empty_input(spark, tmp_path):
    sharded_df = hilbert_shards(documents(spark, []), ["source", "n_chars"], 4)
    assert sharded_df.collect() == []
    write_shards(sharded_df, str(tmp_path), ["source", "n_chars"])
    assert read_shards(spark, str(tmp_path), {"n_chars": (0, 9)}).collect() == []
