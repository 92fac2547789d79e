"""Tests for physical plan properties that determine performance on large and skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted_rows, settings
from tillhouse.models.star import FACTS, FeedModels
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import first_per_key
from tillhouse.reports import queries as reports
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.warehouse import Warehouse

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("fact", FACTS)
def test_fact_plans_avoid_forced_broadcasts_and_python_udfs(spark, small, fact):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_physical_plan(FeedModels(Feeds(spark, small)).fact(fact))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_records_are_deduplicated_per_partition_before_shuffle(spark, small):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* 1, Partial",
        get_physical_plan(Feeds(spark, small).current("orders")),
    )


def test_lookup_uses_aqe_skew_join_without_forcing_it(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS key", "rand(1) AS load"
    )
    lookup_df = first_per_key(
        spark.range(1000).selectExpr("string(id) AS key", "id AS value"),
        ["key"],
        ["value"],
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | scaled_down_conf):
        hot_keys_df = (
            lookup(skewed_df, lookup_df, "key")
            .groupBy("key", "value")
            .sum("load")
            .filter("`sum(load)` > 1")
        )
        assert [row[:2] for row in collect_sorted_rows(hot_keys_df)] == [("0", 0)]
        assert "skew=true" in get_physical_plan(hot_keys_df)


def test_report_prunes_unused_columns(spark, small):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(reports.revenue_by_store(spark, small), "formatted"),
    )
    assert {re.sub(r":\w+", "", schema) for schema in read_schemas} == {
        "id,store_id,updated_at,record_no",
        "id,order_id,line_total,updated_at,record_no",
        "id,name,city,updated_at,record_no",
    }


def test_read_matching_pushes_down_key_range_and_avoids_table_shuffle(spark):
    table = Warehouse(spark).table("live/numbers", key=["id"])
    table.upsert(spark.range(1000)).upsert(spark.range(500, 1500))
    matched_df = table.current().read_matching(spark.range(700, 1003))
    assert "GreaterThanOrEqual(id,700),LessThanOrEqual(id,1002)" in get_physical_plan(
        matched_df, "formatted"
    )
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n.*Filter .*\n.*FileScan",
        get_physical_plan(matched_df),
    )


def test_small_batch_scan_stays_bounded_when_state_grows_tenfold(spark):
    def make_keys_df(*range_args: int):
        return spark.range(*range_args).selectExpr(
            "md5(string(id)) AS key", "id AS value"
        )

    def count_scanned_rows(state_size: int) -> int:
        state = (
            Warehouse(spark)
            .state("live/keys", found_by="key", key=["key"])
            .upsert(make_keys_df(state_size))
        )
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            matched_df = state.current().read_matching(make_keys_df(0, 20_000, 1000))
            assert len(matched_df.collect()) == 20
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 20 < count_scanned_rows(400_000) < 1.5 * count_scanned_rows(40_000) < 20_000


def test_sales_fact_files_are_clustered_by_date(spark, medium):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sales_df = FeedModels(Feeds(spark, medium)).fact("fct_sales")
        output_dir = (
            Warehouse(spark).mart("fct_sales").replace(sales_df).single_folder()
        )
    date_ranges = (
        spark.read.parquet(output_dir)
        .groupBy("_metadata.file_name")
        .agg(F.min("date_sk"), F.max("date_sk"))
        .collect()
    )
    assert (
        len(date_ranges) == 8
        and sum(
            min_date <= 20250331 and 20250301 <= max_date
            for _, min_date, max_date in date_ranges
        )
        <= 2
    )
