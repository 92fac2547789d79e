"""Tests for model, report and data quality rules not covered by the SQL comparisons. All records are synthetic."""

from datetime import date
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_equals_sql,
    create_df,
    collect_sorted_rows,
    settings,
    write_feeds,
)
from tillhouse import specs
from tillhouse.defaults import RUN_TIME
from tillhouse.models import queries
from tillhouse.models.calendar import Calendar, dim_date
from tillhouse.models.payments import (
    RefundRule,
    flagged_payments,
    write_routed_payments,
)
from tillhouse.models.staging import stage
from tillhouse.models.star import Rules, open_models
from tillhouse.quality.queries import dq_duplicate_keys
from tillhouse.reports import queries as reports
from tillhouse.reports.queries import order_status_transitions, stock_valuation
from tillhouse.sources.entities import MissingColumnsError
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.queries import stream_payment_monitor


def test_dim_date_days_and_holidays_match_spec(spark):
    dates_df = dim_date(spark).select(
        "date_sk", "date", "year", "quarter", "is_weekend", "is_public_holiday"
    )
    assert_equals_sql(dates_df, duckdb.connect(), specs.statement("dim_date"))


def test_dim_date_names_and_iso_weeks_match_python_datetime(spark):
    rows = dim_date(
        spark, Calendar(date(2020, 1, 1), date(2021, 1, 10), [date(2020, 2, 29)])
    ).collect()
    assert len(rows) == 376
    for row in rows:
        assert (row.month, row.day_of_month) == (row.date.month, row.date.day)
        assert (row.week_of_year, row.day_of_week) == row.date.isocalendar()[1:]
        assert (row.month_name, row.day_name) == (
            f"{row.date:%B}".ljust(9),
            f"{row.date:%A}".ljust(9),
        )
    assert [(row.date_sk, row.holiday_name) for row in rows if row.holiday_name] == [
        (20200229, "Saturday  Holiday")
    ]


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="before it begins"):
        Calendar(date(2024, 1, 2), date(2024, 1, 1))


def test_staging_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="'stores' lacks .* manager_name"):
        stage("stores", create_df(spark, "id STRING, name STRING", []))


@pytest.mark.parametrize(
    "rule, valid, flagged",
    [
        (RefundRule.TYPE_OR_SIGN, ["negative", "refund"], ["zero"]),
        (RefundRule.TYPE_ONLY, ["refund"], ["negative", "zero"]),
    ],
)
def test_refund_rule_routes_payments_to_fact_or_quarantine(
    spark, tmp_path, rule, valid, flagged
):
    payments = [
        {"id": "zero", "amount_paid": "-0.004", "payment_type": "refund"},
        {"id": "negative", "amount_paid": "-5"},
        {"id": "refund", "amount_paid": "-5", "payment_type": "Partial REFUND"},
        {"id": "unreadable", "amount_paid": "five"},
    ]
    models = open_models(
        spark, write_feeds(tmp_path, payments=payments), Rules(refunds=rule)
    )
    assert collect_sorted_rows(models.fact("fct_payments"), "payment_id") == [
        (key,) for key in valid
    ]
    quarantine_df = flagged_payments(models.staged("payments"), RUN_TIME, rule)
    assert collect_sorted_rows(quarantine_df, "payment_id") == [
        (key,) for key in flagged
    ]


def test_payments_are_partitioned_by_route_and_null_route_raises(
    spark, awkward, tmp_path
):
    queries.payments_routed(spark, awkward, str(tmp_path))
    partition_dirs = {
        path.name for path in tmp_path.glob("marts/payments_routed/*/route=*")
    }
    assert partition_dirs == {"route=valid", "route=flagged", "route=unrouted"}
    with pytest.raises(RuntimeError, match="1 of 2"):
        write_routed_payments(
            create_df(spark, "route STRING", [("valid",), (None,)]),
            Warehouse(spark).audit("routes"),
        )


def test_order_discount_is_allocated_to_the_cent(spark, tmp_path):
    totals = {"a": "10", "b": "10", "c": "10", "returned": "-4", "unpriced": None}
    order_items = [
        {"id": key, "order_id": "O1", "line_total": total}
        for key, total in totals.items()
    ]
    source = write_feeds(
        tmp_path,
        orders=[{"id": "O1", "discount_amount": "1.00"}],
        order_items=order_items,
    )
    allocations = dict(
        collect_sorted_rows(
            queries.sales_discount_allocation(spark, source),
            "order_item_id",
            "allocated_discount",
        )
    )
    assert allocations == {
        "a": Decimal("0.33"),
        "b": Decimal("0.33"),
        "c": Decimal("0.34"),
        "returned": 0,
        "unpriced": 0,
    }


@pytest.mark.parametrize("sign", [1, -1])
def test_discount_rounding_remainder_is_distributed_across_order_items(
    spark, tmp_path, sign
):
    order_items = [
        {"id": f"L{i}", "order_id": "O1", "line_total": "1.00"} for i in range(1000)
    ]
    source = write_feeds(
        tmp_path,
        orders=[{"id": "O1", "discount_amount": str(sign * 9.99)}],
        order_items=order_items,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts_df = (
            queries.sales_discount_allocation(spark, source)
            .groupBy("allocated_discount")
            .count()
        )
        assert dict(collect_sorted_rows(counts_df)) == {
            sign * Decimal("0.01"): 999,
            0: 1,
        }


def test_status_duration_is_measured_from_status_change(spark, tmp_path):
    updates = [
        ("01 00", "pending"),
        ("01 23", "pending"),
        ("02 00", "paid"),
        ("02 01", "paid"),
        ("02 03", "shipped"),
    ]
    orders = [
        {"id": "O1", "updated_at": f"2024-01-{day_hour}:00:00", "status": status}
        for day_hour, status in updates
    ]
    transitions_df = order_status_transitions(
        spark, write_feeds(tmp_path, orders=orders)
    )
    assert collect_sorted_rows(transitions_df) == [
        ("paid", "shipped", 1, 1, 3.0),
        ("pending", "paid", 1, 1, 24.0),
    ]


def test_duplicate_key_conflicts_are_detected_despite_hash_collision(spark, tmp_path):
    # The second name was constructed to produce a 64-bit hash collision with the first.
    names = {
        "S1": ["Lagos Main Store", "S00285417Eeo7577"],
        "S2": ["Same", "Same"],
        "S3": ["", None],
    }
    stores = [
        {"id": key, "name": name, "updated_at": "2024-01-01 00:00:00"}
        for key in names
        for name in names[key]
    ]
    duplicates_df = dq_duplicate_keys(spark, write_feeds(tmp_path, stores=stores))
    assert collect_sorted_rows(duplicates_df, "id", "has_conflict") == [
        ("S1", True),
        ("S2", False),
        ("S3", True),
    ]


def test_batch_and_streaming_queries_raise_on_missing_feed_column(spark, tmp_path):
    source = write_feeds(tmp_path, payments=[{"id": "Y1"}])
    path = tmp_path / "erp_payments.parquet"
    pq.write_table(pq.read_table(path).drop_columns("amount_paid"), path)
    for query in (queries.fct_payments, stream_payment_monitor):
        with pytest.raises(ValueError, match="amount_paid"):
            query(spark, source)


def test_stock_valuation_uses_fifo_costing(spark, tmp_path):
    products = [
        {
            "id": "P1",
            "cost_price": cost,
            "updated_at": f"2024-01-0{day} 00:00:00",
            "run_date": date(2024, 1, day),
        }
        for day, cost in ((2, "2.00"), (5, "3.00"))
    ]
    movements = [
        {
            "id": f"M{n}",
            "product_id": "P1",
            "store_id": "S1",
            "quantity": units,
            "moved_at": f"2024-01-0{n} 08:00:00",
        }
        for n, units in ((1, "10"), (3, "4"), (5, "4"), (6, "-8"), (9, "50"))
    ]
    source = write_feeds(tmp_path, products=products, inventory_movements=movements)
    valuation_df = stock_valuation(spark, source, date(2024, 1, 7))
    assert collect_sorted_rows(valuation_df) == [
        ("P1", "S1", 10, Decimal(20), 2, date(2024, 1, 1), 3.6)
    ]


@pytest.mark.parametrize(
    "report, amount",
    [
        (reports.revenue_by_store, "total_revenue"),
        (reports.customer_segments, "total_revenue"),
        (reports.payment_method_split, "total_amount"),
    ],
)
def test_ranked_reports_sort_descending_with_nulls_last(spark, awkward, report, amount):
    amounts = [row[amount] for row in report(spark, awkward).collect()]
    assert amounts == sorted(
        amounts, key=lambda value: (value is not None, value), reverse=True
    )
