"""Tests for SCD Type 2 history, including worked examples and invariance to run batching. All data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.support import (
    assert_matches_spec,
    inject_write_failures,
    create_df,
    collect_sorted_rows,
    settings,
    write_feeds,
)
from tillhouse.models import queries
from tillhouse.models.snapshots import extend_snapshot, get_snapshot_updates
from tillhouse.models.star import FeedModels
from tillhouse.operators import scd2
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.warehouse import Warehouse


def change(key: str, updated_on: str, run: str | None = None, **values) -> dict:
    return {
        "id": key,
        "updated_at": f"{updated_on}T00:00:00Z",
        "run_date": date.fromisoformat(run or updated_on),
        **values,
    }


def test_city_change_closes_previous_version_and_stale_records_are_ignored(
    spark, tmp_path
):
    customers = [
        change("C1", "2024-01-01", city="Ibadan"),
        change("C1", "2024-02-15", city="Enugu"),
        change("C1", "2024-02-15", run="2024-03-01", city="Same time, later run"),
        change("C1", "2024-01-20", run="2025-08-01", city="Arrived late"),
    ]
    dimension_df = queries.dim_customer(
        spark, write_feeds(tmp_path, customers=customers)
    )
    assert collect_sorted_rows(
        dimension_df, "valid_from", "valid_to", "city", "is_current"
    ) == [
        (datetime(2024, 1, 1), datetime(2024, 2, 15), "Ibadan", False),
        (datetime(2024, 2, 15), None, "Enugu", True),
    ]


def test_sales_use_point_in_time_price_and_category(spark, tmp_path):
    products = [
        change("P1", "2024-01-01", category="Kitchen", selling_price="150"),
        change("P1", "2024-03-10", category="Garden", selling_price="120"),
    ]
    sale_dates = ["2023-12-31", "2024-03-09", "2024-03-10"]
    order_items = [
        {"id": day, "product_id": "P1", "created_at": f"{day} 00:00:00"}
        for day in sale_dates
    ]
    sales_df = queries.fct_sales_as_of(
        spark, write_feeds(tmp_path, products=products, order_items=order_items)
    )
    assert collect_sorted_rows(sales_df, "order_item_id", "category", "price") == [
        ("2023-12-31", None, None),
        ("2024-03-09", "Kitchen", Decimal(150)),
        ("2024-03-10", "Garden", Decimal(120)),
    ]


@pytest.mark.parametrize("entity", ["customers", "products"])
def test_history_is_consistent_across_batching_failures_and_replays(
    spark, awkward, monkeypatch, entity
):
    feeds = Feeds(spark, awkward)
    warehouse = Warehouse(spark)

    def apply_batch(batch: Feeds):
        return extend_snapshot(warehouse, entity, get_snapshot_updates(batch, entity))

    initial_rows = collect_sorted_rows(
        apply_batch(feeds.through(date(2024, 6, 1))).read()
    )
    second_batch = feeds.after(date(2024, 6, 1)).through(date(2025, 7, 1))
    inject_write_failures(monkeypatch, f"snapshots/{entity}")
    with pytest.raises(OSError):
        apply_batch(second_batch)
    assert collect_sorted_rows(warehouse.snapshot(entity).read()) == initial_rows
    apply_batch(second_batch)
    assert apply_batch(second_batch).last_write()[1].isEmpty()
    assert_matches_spec(
        apply_batch(feeds.after(date(2025, 7, 1))).read(), f"snapshot_{entity}", awkward
    )


def test_open_versions_match_history_rows_with_null_valid_to(spark, awkward):
    models = FeedModels(Feeds(spark, awkward))
    assert collect_sorted_rows(
        models.open_versions("customers")
    ) == collect_sorted_rows(models.history("customers").filter("valid_to IS NULL"))


def test_hot_key_handling_does_not_change_history(spark):
    rng = Random(1)
    timestamps = [
        None,
        *(
            datetime(1969, 12, 31, 20) + timedelta(minutes=7 * step)
            for step in range(200)
        ),
    ]
    changes = [
        (rng.choice("aaaabc"), rng.choice(timestamps), record_no)
        for record_no in range(300)
    ]
    log_df = create_df(
        spark, "id STRING, updated_at TIMESTAMP_NTZ, record_no BIGINT", changes
    )
    assert collect_sorted_rows(
        scd2.build_history_from_log(log_df, "id", hot_rows=100)
    ) == collect_sorted_rows(scd2.build_history_from_log(log_df, "id"))


def test_subsecond_hot_key_updates_are_versioned_across_partitions(spark):
    updated_at_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MICROSECOND AS updated_at"
    )
    log_df = spark.range(9000).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS key", updated_at_expr, "id AS record_no"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        history_df = (
            scd2.build_history_from_log(log_df, "key")
            .selectExpr("*", "spark_partition_id() AS task")
            .filter("key = '0'")
        )
        version_numbers, starts, ends, partition_ids = zip(
            *collect_sorted_rows(
                history_df, "version_no", "valid_from", "valid_to", "task"
            )
        )
    assert version_numbers == tuple(range(1, 3001)) and ends == (*starts[1:], None)
    assert max(map(partition_ids.count, set(partition_ids))) < 1500


def test_missing_employees_are_closed_and_reopened_on_return(spark, tmp_path):
    run_dates = ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]
    continuous_records = [change("stays", "2023-01-01", run=day) for day in run_dates]
    intermittent_records = [
        change("returns", "2023-01-01", run=day) for day in (run_dates[0], run_dates[2])
    ]
    source = write_feeds(
        tmp_path,
        employees=[
            *continuous_records,
            *intermittent_records,
            change("returns", run_dates[3]),
        ],
    )
    history_df = queries.scd2_close_missing(spark, source)
    assert collect_sorted_rows(
        history_df, "opened_on", "employee_id", "closed_on", "close_reason"
    ) == [
        (date(2024, 1, 1), "returns", date(2024, 2, 1), "missing"),
        (date(2024, 1, 1), "stays", None, None),
        (date(2024, 3, 1), "returns", date(2024, 4, 1), "changed"),
        (date(2024, 4, 1), "returns", None, None),
    ]
