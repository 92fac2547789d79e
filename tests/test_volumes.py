"""Tests for shuffle and write volumes with automatic broadcast joins disabled. All data is synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tests.support import collect_sorted_rows, settings
from tillhouse.functions.readers import ColumnKind
from tillhouse.models.snapshots import extend_snapshot
from tillhouse.models.star import DIMENSIONS
from tillhouse.operators import sifting
from tillhouse.session import run_concurrently
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.folders import Folder
from tillhouse.sources.warehouse import Warehouse

NUM_ROWS = 20_000
# 128 characters of padding that shuffle compression cannot shrink.
PADDING_EXPR = "sha2(string(id), 512)"


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@contextmanager
def shuffling_less_than(spark, bytes_per_row: int) -> Iterator[None]:
    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    yield
    assert 0 < (get_shuffle_write_bytes() - bytes_before) / NUM_ROWS < bytes_per_row


def make_wide_df(spark, version: int, step: int = 1):
    columns = (
        "string(nullif(id, 0)) AS id",
        f"{version} AS version",
        "id AS record_no",
        f"{PADDING_EXPR} AS note",
    )
    return spark.range(0, NUM_ROWS, step).selectExpr(
        *columns, "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at"
    )


def count_by_version(df) -> list[tuple]:
    return collect_sorted_rows(
        df.selectExpr("version", "length(note) AS size")
        .groupBy("version", "size")
        .count()
    )


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, monkeypatch):
    table = (
        Warehouse(spark)
        .lake("orders")
        .upsert(make_wide_df(spark, 1))
        .upsert(make_wide_df(spark, 2, step=100))
    )
    with shuffling_less_than(spark, 10):
        assert count_by_version(table.read()) == [
            (1, 128, NUM_ROWS - 200),
            (2, 128, 200),
        ]
    monkeypatch.setattr(sifting, "_BLOCKS", 2)
    assert count_by_version(table.read()) == [(1, 128, NUM_ROWS - 200), (2, 128, 200)]


def test_snapshot_does_not_shuffle_full_rows_for_unchanged_records(spark):
    def make_source_df(day: str):
        time_exprs = (
            f"make_timestamp_ntz(2025, 1, {day}, 0, 0, 0) AS updated_at",
            "DATE '2025-02-01' AS run_date",
        )
        return spark.range(NUM_ROWS).selectExpr(
            "string(nullif(id, 0)) AS customer_id",
            f"{PADDING_EXPR} AS note",
            *time_exprs,
        )

    warehouse = Warehouse(spark)
    extend_snapshot(warehouse, "customers", make_source_df("1"))
    with shuffling_less_than(spark, 60):
        _, written_df = extend_snapshot(
            warehouse, "customers", make_source_df("IF(id % 100 = 0, 2, 1)")
        ).last_write()
    assert collect_sorted_rows(written_df, "count(*)", "count(valid_to)") == [
        (400, 200)
    ]


def test_stored_surrogate_key_size_is_close_to_16_bytes(spark):
    table = (
        Warehouse(spark)
        .mart("dim_store")
        .replace(spark.range(NUM_ROWS).selectExpr("md5(string(id)) AS store_sk"))
    )
    assert Folder(spark, table.path).size(table.current().commits[0]) / NUM_ROWS < 22


def test_initial_load_shuffles_only_records_with_duplicate_ids(spark):
    table = Warehouse(spark).lake("orders")
    updates_df = make_wide_df(spark, 2, step=100)
    with shuffling_less_than(spark, 30):
        table.upsert_newer(
            make_wide_df(spark, 1).union(updates_df).union(updates_df), "version"
        )
    assert count_by_version(table.read()) == [(1, 128, NUM_ROWS - 200), (2, 128, 200)]


@pytest.fixture(scope="module")
def stored_star(spark):
    """Build a warehouse with the raw tables and dimensions that facts read. Each row has distinct foreign keys."""
    warehouse = Warehouse(spark)
    time_expr = "concat(date_add('2024-01-01', int(id % 300)), ' 12:00:00')"

    def write_entity(entity: str) -> None:
        kinds = ENTITIES[entity].kinds.items()
        columns = (
            f"{time_expr if kind is ColumnKind.TIME else 'string(id + 1)'} AS {name}"
            for name, kind in kinds
        )
        df = spark.range(0, NUM_ROWS, numPartitions=2).selectExpr(*columns)
        name = entity.removesuffix("s")
        if f"dim_{name}" in DIMENSIONS:
            dim_columns = (
                f"id AS {name}_id",
                f"md5('{name}' || id) AS {name}_sk",
                "true AS is_current",
            )
            warehouse.mart(f"dim_{name}").replace(df.selectExpr(*dim_columns))
        else:
            warehouse.raw(entity).replace(df)

    run_concurrently(spark, write_entity, ENTITIES)
    return warehouse


FACT_BYTES = {
    "fct_sales": 650,
    "fct_payments": 270,
    "fct_order_lifecycle": 360,
    "fct_inventory_daily": 255,
}


def test_incremental_load_shuffles_records_once(spark):
    table = (
        Warehouse(spark)
        .lake("orders")
        .upsert(make_wide_df(spark, 1))
        .upsert(make_wide_df(spark, 2, step=50))
    )
    table.upsert(make_wide_df(spark, 3, step=100))
    with shuffling_less_than(spark, 250):
        _, written_df = table.upsert_newer(
            make_wide_df(spark, 2), "version"
        ).last_write()
    assert count_by_version(written_df) == [(2, 128, NUM_ROWS - 400)]
