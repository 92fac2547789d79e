"""Tests for ingestion with duplicates, interruptions and late-arriving records. All records are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_spec,
    inject_write_failures,
    create_df,
    collect_sorted_rows,
    write_feeds,
)
from tillhouse.ingest import audits, queries
from tillhouse.ingest.backfill import backfill
from tillhouse.sources.entities import INCREMENTAL, MissingColumnsError
from tillhouse.sources.feeds import Feeds, union_entities
from tillhouse.sources.warehouse import Warehouse


def make_order(key: str, updated_on: str | None, **values) -> dict:
    return {"id": key, "updated_at": updated_on and f"{updated_on}T00:00:00Z", **values}


def page(entity: str, *records: dict) -> dict:
    return {"entity": entity, "body": json.dumps({"data": records})}


def test_interrupted_backfill_resumes_and_matches_bulk_load(
    spark, awkward, monkeypatch
):
    feeds = Feeds(spark, awkward)
    warehouse = Warehouse(spark)
    start_date = date(2024, 1, 1)
    end_date = date(2024, 3, 31)
    assert backfill(feeds, warehouse, date(2024, 3, 1), end_date) == dict.fromkeys(
        INCREMENTAL, 31
    )
    inject_write_failures(monkeypatch, "lake/payments")
    with pytest.raises(OSError):
        backfill(feeds, warehouse, start_date, end_date)
    days_loaded = backfill(feeds, warehouse, start_date, end_date, days_per_step=31)
    assert days_loaded == dict.fromkeys(INCREMENTAL, 0) | {"payments": 60}
    result_df = queries.backfill_date_range(spark, awkward, warehouse.root)
    assert_matches_spec(result_df, "backfill_date_range", awkward)
    stored_df = union_entities(
        lambda entity: warehouse.lake(entity).read().select("id"), INCREMENTAL
    )
    assert stored_df.count() == result_df.count()


def test_backfill_rejects_end_date_before_start_date(spark, empty):
    with pytest.raises(ValueError, match="cannot backfill"):
        backfill(
            Feeds(spark, empty), Warehouse(spark), date(2024, 2, 1), date(2024, 1, 1)
        )


def test_load_report_error_identifies_feed_and_missing_column(spark, tmp_path):
    source = write_feeds(tmp_path)
    path = tmp_path / "erp_payments.parquet"
    pq.write_table(pq.read_table(path).drop_columns("amount_paid"), path)
    with pytest.raises(
        MissingColumnsError, match="'payments' lacks the column.s. amount_paid"
    ):
        queries.load_report(spark, source)


def test_load_counts_deduplicate_boundary_record_numbers(spark, tmp_path):
    record_numbers = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    source = write_feeds(
        tmp_path,
        orders=[
            {"id": "O1", "record_no": record_no} for record_no in record_numbers * 2
        ],
    )
    counts_df = audits.compute_load_counts(
        audits.deliveries(Feeds(spark, source), ["orders"])
    )
    assert collect_sorted_rows(
        counts_df, "rows_read", "records", "undated", "inserted"
    ) == [(20, 10, 10, 1)]


def test_mismatched_load_counts_fail_reconciliation(spark):
    schema = "entity STRING, run_date DATE, " + ", ".join(
        f"{column} INT"
        for column in (
            "rows_read",
            "records",
            "inserted",
            "updated",
            "undated",
            "table_rows",
        )
    )
    with pytest.raises(audits.LoadReconciliationError, match="orders"):
        audits.validate_load_counts(
            create_df(spark, schema, [("orders", date(2024, 1, 1), 3, 2, 2, 1, 0, 2)])
        )
