"""Named source data audits. Audits that persist their results write them under ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.star import open_models
from tillhouse.quality import audits
from tillhouse.sources.feeds import Feeds, union_entities
from tillhouse.sources.warehouse import Warehouse


def staging_cast_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine every source value that cannot be cast to its column's type."""
    feeds = Feeds(spark, source)
    rejects = union_entities(
        lambda entity: audits.cast_rejects(entity, feeds.records(entity))
    )
    return Warehouse(spark, output).audit("cast_rejects").replace(rejects).read()


def dq_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the duplicate ids in each feed, flagging those that changed without a new change timestamp."""
    feeds = Feeds(spark, source)
    return audits.find_duplicate_ids(
        union_entities(
            lambda entity: audits.extract_record_content(entity, feeds.records(entity))
        )
    )


def dq_source_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned foreign keys between source entities, which the fact tables show only as null keys."""
    return audits.count_foreign_key_violations(open_models(spark, source))


def orphan_order_items(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write an audit row for each order line with no matching order."""
    models = open_models(spark, source)
    lines = audits.find_orphan_lines(
        models.staged("order_items"), models.ids("orders").toDF("order_id")
    )
    return Warehouse(spark, output).audit("orphan_order_items").replace(lines).read()


def line_total_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Return the order lines whose total is negative or does not reconcile with price, quantity and discount."""
    return audits.line_total_mismatches(
        open_models(spark, source).staged("order_items")
    )
