"""Tests for incremental refresh of the sales fact table: correctness, failure recovery and required inputs."""

from datetime import date

import pytest

from tests.support import (
    assert_equals_sql,
    assert_matches_spec,
    connect_duckdb_with_tables,
    inject_write_failures,
    collect_sorted_rows,
    write_feeds,
)
from tillhouse import specs
from tillhouse.plans import queries
from tillhouse.plans.refresh import build_sales, refresh_sales
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.warehouse import Warehouse


def make_record(run_day: int, changed: int | None = None, **columns: str) -> dict:
    """Build a synthetic May 2025 record delivered on `run_day` and updated on day `changed` (default: `run_day`)."""
    return {
        "run_date": date(2025, 5, run_day),
        "updated_at": f"2025-05-0{changed or run_day} 08:00:00",
        **columns,
    }


def test_incremental_refresh_matches_full_rebuild(spark, awkward):
    feeds = Feeds(spark, awkward)
    warehouse = Warehouse(spark)
    sales_table = build_sales(feeds, warehouse, through=date(2025, 7, 1))
    for batch in (feeds.through(date(2026, 1, 1)), feeds):
        assert not refresh_sales(batch, warehouse).isEmpty()
    assert refresh_sales(feeds, warehouse).isEmpty()
    assert_matches_spec(sales_table.read(), "fct_sales", awkward)

    sales_table.replace(sales_table.read())
    with pytest.raises(ValueError, match="which runs it covers"):
        refresh_sales(feeds, warehouse)


@pytest.mark.parametrize("feeds", ["medium", "awkward", "empty"])
def test_refresh_returns_exactly_the_changed_rows(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    connection = connect_duckdb_with_tables(source, "fct_sales")
    for entity in ENTITIES:
        connection.execute(
            f"CREATE TABLE early_{entity} AS SELECT * FROM erp_{entity} WHERE run_date <= '2025-12-31'"
        )
        connection.execute(
            f"CREATE OR REPLACE VIEW erp_{entity} AS SELECT * FROM early_{entity}"
        )
    connection.execute(f"CREATE TABLE earlier AS {specs.statement('fct_sales')}")
    expected_sql = """
        SELECT *, IF(order_item_id IN (SELECT order_item_id FROM earlier), 'update', 'insert') AS change_kind
        FROM (SELECT * FROM fct_sales EXCEPT SELECT * FROM earlier)"""
    assert_equals_sql(
        queries.fct_sales_refresh(spark, source), connection, expected_sql
    )


def test_refresh_requires_only_new_runs_of_orders_and_order_items(spark, tmp_path):
    orders = [
        make_record(2, id="O1", customer_id="C1", store_id="S1"),
        make_record(2, id="O2", discount_amount="2"),
    ]
    order_items = [
        make_record(2, id=f"L{n}", order_id=f"O{n}", product_id=f"P{n}", quantity="1")
        for n in (1, 2, 3, 4)
    ]
    new_orders = [
        make_record(3, changed=1, id="O2", discount_amount="9"),
        make_record(3, id="O3", discount_amount="3"),
    ]
    new_order_items = [
        make_record(3, changed=1, id="L2", quantity="9"),
        make_record(3, id="L5", order_id="O2", quantity="5"),
    ]
    dimensions = {
        "customers": [make_record(3, id="C1")],
        "products": [make_record(3, id="P4")],
        "stores": [make_record(3, id="S1")],
    }
    initial_source = write_feeds(
        tmp_path / "history", orders=orders, order_items=order_items
    )
    incremental_source = write_feeds(
        tmp_path / "news", orders=new_orders, order_items=new_order_items, **dimensions
    )

    warehouse = Warehouse(spark)
    build_sales(Feeds(spark, initial_source), warehouse, through=date(2025, 5, 2))
    changes_df = refresh_sales(Feeds(spark, incremental_source), warehouse)
    has_key_exprs = (
        f"{dimension}_sk IS NOT NULL" for dimension in ("customer", "store", "product")
    )
    assert collect_sorted_rows(
        changes_df,
        "order_item_id",
        "change_kind",
        "quantity",
        "discount_amount",
        *has_key_exprs,
    ) == [
        ("L1", "update", 1, None, True, True, False),
        ("L3", "update", 1, 3, False, False, False),
        ("L4", "update", 1, None, False, False, True),
        ("L5", "insert", 5, 2, False, False, False),
    ]


@pytest.mark.parametrize(
    ("stopped_at", "last_run", "value"),
    [("refresh/orders", 2, 2), ("refresh/lines", 3, 1)],
)
def test_interrupted_refresh_recovers_even_if_later_run_reverts_changes(
    spark, tmp_path, monkeypatch, stopped_at, last_run, value
):
    values_by_day = {1: "1", 2: "2", 3: "1"}
    orders = [
        make_record(day, id="O1", discount_amount=amount)
        for day, amount in values_by_day.items()
    ]
    order_items = [
        make_record(day, id="L1", order_id="O1", quantity=qty)
        for day, qty in values_by_day.items()
    ]
    feeds = Feeds(spark, write_feeds(tmp_path, orders=orders, order_items=order_items))
    warehouse = Warehouse(spark)
    sales_table = build_sales(feeds, warehouse, through=date(2025, 5, 1))
    inject_write_failures(monkeypatch, stopped_at)
    with pytest.raises(OSError, match="outage"):
        refresh_sales(feeds.through(date(2025, 5, 2)), warehouse)

    changes_df = refresh_sales(feeds.through(date(2025, 5, last_run)), warehouse)
    for df in (changes_df, sales_table.read()):
        assert collect_sorted_rows(df, "quantity", "discount_amount") == [
            (value, value)
        ]
