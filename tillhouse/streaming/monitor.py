"""Streaming job that reveals an increase in anomalous payments before the week ends.

Counts are grouped by delivery week. Processed ``record_no`` values are stored alongside the counts for deduplication,
so each file is counted exactly once, however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import period_start
from tillhouse.models.payments import ROUTES, route_payments
from tillhouse.models.staging import stage
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import StreamJob, apply_totals_delta, filter_new_rows


def weekly_routes(warehouse: Warehouse) -> Table:
    """Return the table of distinct payment record counts per delivery week and route, as of the last batch."""
    return warehouse.table("live/weekly_routes", key=["week_start"])


def count_payment_batch(routed: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Store unseen records and add only those to the weekly counts. Replaying a batch yields the same new records."""
    seen = warehouse.state("live/weekly_routes_records", found_by="record_no")
    _, new_rows = seen.append(
        filter_new_rows(routed.distinct(), seen, "record_no"), label
    ).last_write()
    counts = new_rows.select(
        "week_start",
        *((F.col("route") == route).cast("long").alias(route) for route in ROUTES),
    )
    apply_totals_delta(weekly_routes(warehouse), counts.limit(0), counts, label)


def payment_monitor_job(records: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the job that updates ``weekly_routes`` from a stream of payment records."""
    routed = route_payments(stage("payments", records, keep=["run_date", "record_no"]))
    rows = routed.select(
        "record_no", "route", period_start("run_date", "week").alias("week_start")
    )
    return StreamJob("payment_monitor", rows, warehouse, count_payment_batch)
