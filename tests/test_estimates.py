"""Tests that sketch-based reports match exact results within their documented error bounds."""

import math

import pytest

from tests.support import connect_duckdb_with_tables, create_df, collect_sorted_rows
from tillhouse.reports import estimates, queries


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_buyer_counts_are_within_tolerance_and_order_counts_are_exact(spark, source):
    exact_result = connect_duckdb_with_tables(source, "stg_orders").execute(
        """SELECT period, store_id, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(ordered_at, '%Y-%m'), 'all']) AS period FROM stg_orders)
        WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND ordered_at IS NOT NULL
        GROUP BY period, ROLLUP (store_id)"""
    )
    expected = {row[:2]: row[2:] for row in exact_result.fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_store_buyers(spark, source))
    }
    assert actual.keys() == expected.keys()
    for group_key, (order_count, buyer_count) in expected.items():
        assert actual[group_key] == (
            order_count,
            pytest.approx(buyer_count, rel=0.05, abs=2),
        )


def test_merges_sketches_from_separate_runs(spark):
    def build_sketches(customer_ids: range):
        orders = [
            (f"C{customer_id}", "S1", "2024-05-01T00:00:00")
            for customer_id in customer_ids
        ]
        orders_df = create_df(
            spark,
            "customer_id STRING, store_id STRING, ordered_at TIMESTAMP_NTZ",
            orders,
        )
        return estimates.buyer_sketches(orders_df)

    merged_df = estimates.buyers(
        build_sketches(range(60)).union(build_sketches(range(40, 100)))
    )
    assert set(collect_sorted_rows(merged_df, "orders", "buyers")) == {(120, 100)}


def test_percentile_rank_error_is_within_half_a_percent(spark, source):
    exact_result = connect_duckdb_with_tables(source, "stg_orders").execute(
        """SELECT store_id, list_sort(list((epoch_us(delivered_at) - epoch_us(ordered_at)) // 1000000))
        FROM stg_orders WHERE store_id IS NOT NULL AND delivered_at >= ordered_at GROUP BY store_id"""
    )
    durations = dict(exact_result.fetchall())
    actual = collect_sorted_rows(queries.approx_delivery_percentiles(spark, source))
    assert {row[0]: row[1] for row in actual} == {
        store: len(seconds) for store, seconds in durations.items()
    }
    for store, count, *percentiles in actual:
        assert percentiles == sorted(percentiles)
        for quantile, seconds in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count + 1), count)
            assert (
                durations[store][min_rank - 1]
                <= seconds
                <= durations[store][max_rank - 1]
            )


def test_bestsellers_include_frequent_and_exclude_rare_products(spark, source):
    exact_result = connect_duckdb_with_tables(source, "stg_order_items").execute(
        """SELECT date_trunc('month', created_at)::DATE AS month, product_id, count(*),
                  sum(count(*)) OVER (PARTITION BY month)
        FROM stg_order_items WHERE product_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"""
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_bestsellers(spark, source))
    }
    for month, product, line_count, monthly_total in exact_result.fetchall():
        if estimate := actual.pop((month, product), None):
            assert line_count >= 0.005 * monthly_total
            assert estimate == (
                pytest.approx(line_count, abs=0.005 * monthly_total),
                monthly_total,
            )
        else:
            assert line_count < 0.01 * monthly_total
    assert not actual


def test_finds_bestsellers_when_cardinality_far_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    order_items_df = spark.range(300_000).selectExpr(
        f"{product_expr} AS product_id", "TIMESTAMP_NTZ '2024-05-05' AS created_at"
    )
    actual = collect_sorted_rows(
        estimates.bestsellers(order_items_df), "product_id", "estimated_lines"
    )
    assert actual == [("one percent", pytest.approx(3000, abs=1500))]
