"""Named ingestion jobs that read a folder of feeds. Jobs that persist tables write them under ``output``."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import HALF_YEAR_CLOSE, RUN_TIME, YEAR_CLOSE
from tillhouse.ingest import audits, paging
from tillhouse.ingest.backfill import backfill, read_changes_between
from tillhouse.sources.entities import ENTITIES, INCREMENTAL
from tillhouse.sources.feeds import Feeds, union_entities
from tillhouse.sources.warehouse import Warehouse


def api_cursor_chains(spark: SparkSession, source: str) -> DataFrame:
    """Return each valid page's position in its cursor chain, to show where an extract was interrupted."""
    return paging.build_cursor_chains(Feeds(spark, source).pages())


def api_request_health(spark: SparkSession, source: str) -> DataFrame:
    """Count rate limits, errors, timeouts, and recovered and abandoned cursors per entity."""
    return paging.summarize_request_health(Feeds(spark, source).pages())


def backfill_date_range(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Backfill the lake for a date range and return each loaded id with its record, first change date and day count."""
    feeds = Feeds(spark, source)
    warehouse = Warehouse(spark, output)
    backfill(feeds, warehouse, start_date, end_date)

    def read_change_dates(entity: str) -> DataFrame:
        return read_changes_between(feeds, entity, start_date, end_date).select(
            "id", F.to_date("changed_at").alias("day")
        )

    def read_lake_records(entity: str) -> DataFrame:
        return (
            warehouse.lake(entity)
            .read()
            .select("id", "record_no", F.col("changed_at").alias("updated_at"))
        )

    changes_by_id = union_entities(read_change_dates, INCREMENTAL).groupBy(
        "entity", "id"
    )
    load_stats = changes_by_id.agg(
        F.min("day").alias("first_day"), F.count_distinct("day").alias("days_loaded")
    )
    return union_entities(read_lake_records, INCREMENTAL).join(
        load_stats, ["entity", "id"]
    )


def load_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the read, insert and update counts per run and entity.

    Raises if a feed is unreadable or the counts do not reconcile.
    """
    counts = audits.compute_load_counts(
        audits.deliveries(Feeds(spark, source).verified())
    )
    report = Warehouse(spark, output).audit("load_report").replace(counts).read()
    audits.validate_load_counts(report)
    return report


def late_record_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return late-arriving records that fall behind the change-time watermark and are missed by incremental loads."""
    return audits.find_late_records(
        audits.deliveries(Feeds(spark, source), INCREMENTAL)
    )
