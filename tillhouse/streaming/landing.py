"""Streaming jobs that deduplicate and append API pages to the landing table and payments to their route partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.ingest.landing import landing_rows, landing_table, with_fields
from tillhouse.models.payments import route_payments
from tillhouse.models.staging import stage
from tillhouse.sources.feeds import with_change_time
from tillhouse.sources.pages import distinct_pages
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import StreamJob, filter_new_rows


def landed_pages(warehouse: Warehouse) -> Table:
    """Return the landing table of accepted and rejected records from all streamed pages."""
    return landing_table(warehouse, "stream")


def land_page_batch(responses: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Append new pages. Accepted and rejected records share one commit, which also marks the pages as processed."""
    table = landed_pages(warehouse)
    table.append(
        landing_rows(filter_new_rows(distinct_pages(responses), table, "page_id")),
        label,
    )


def page_landing_job(responses: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that lands a stream of API responses in ``landed_pages``."""
    return StreamJob("pages", responses, warehouse, land_page_batch)


def landing_summary(landing_df: DataFrame) -> DataFrame:
    """Summarize page counts, record outcomes and the latest landed change time per entity."""
    outcome = F.col("outcome")
    is_first_in_page = F.coalesce("position", F.lit(1)) == 1
    return (
        with_change_time(with_fields(landing_df, "id", "updated_at"))
        .groupBy("entity")
        .agg(
            F.count_if(is_first_in_page).alias("pages"),
            F.count_if(outcome == "bad_page").alias("bad_pages"),
            F.count_if(outcome == "landed").alias("landed"),
            F.count_if(outcome == "no_id").alias("rejected"),
            F.count_distinct("id").alias("distinct_ids"),
            F.max(F.when(outcome == "landed", F.col("changed_at"))).alias(
                "latest_updated_at"
            ),
        )
    )


def routed_payments(warehouse: Warehouse) -> Table:
    """Return the table of all streamed payment records, partitioned by route."""
    return warehouse.table("live/payments", partition_by=["route"])


def append_payment_batch(routed: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Deduplicate payment records and append the new ones to their route partitions."""
    table = routed_payments(warehouse)
    table.append(filter_new_rows(routed.distinct(), table, "record_no"), label)


def payment_routing_job(payments_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that routes each streamed payment record independently and appends it to ``routed_payments``."""
    routed_df = route_payments(stage("payments", payments_df, keep=["record_no"]))
    output_df = routed_df.select(
        "record_no", "payment_id", "amount_paid", "is_refund", "route", "flag_reason"
    )
    return StreamJob("payments", output_df, warehouse, append_payment_batch)
