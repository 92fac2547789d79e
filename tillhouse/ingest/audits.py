"""Load audits: record counts per run and detection of late-arriving records that incremental loads miss."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join, lookup
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.feeds import Feeds, union_entities
from tillhouse.sources.folders import Scratch

_RUN_KEY = ["entity", "run_date"]


class LoadReconciliationError(RuntimeError):
    """Raised when a load's counts do not reconcile."""


def deliveries(feeds: Feeds, entities: Iterable[str] = ENTITIES) -> DataFrame:
    """Union the entities' feeds, keeping only the identifiers, run date and change timestamp."""
    columns = ("record_no", "id", "run_date", "changed_at")
    return union_entities(
        lambda entity: feeds.records(entity).select(*columns), entities
    )


def compute_load_counts(deliveries_df: DataFrame) -> DataFrame:
    """Count rows read, distinct records, inserted and updated IDs, and resulting table rows per entity and run."""
    # Record numbers are sequential within a run, so 64-bit bitmaps can deduplicate them before the shuffle.
    bucket = F.shiftright("record_no", 6)
    bitmask = F.expr("shiftleft(1L, CAST(record_no & 63 AS INT))")
    bucket_counts_df = deliveries_df.groupBy(*_RUN_KEY, bucket.alias("word")).agg(
        F.count("*").alias("rows_read"),
        F.bit_count(F.bit_or(bitmask)).alias("records"),
        F.bit_count(
            F.bit_or(F.when(F.isnull("changed_at"), bitmask).otherwise(0))
        ).alias("undated"),
    )
    # The collected set is bounded by the number of calendar days, no matter how often an ID was delivered.
    id_runs_df = (
        deliveries_df.groupBy("entity", "id")
        .agg(F.sort_array(F.collect_set("run_date")).alias("runs"))
        .select("entity", F.posexplode("runs").alias("earlier_runs", "run_date"))
    )
    return (
        bucket_counts_df.unionByName(id_runs_df, allowMissingColumns=True)
        .groupBy(*_RUN_KEY)
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.sum("records").alias("records"),
            F.count_if(F.col("earlier_runs") == 0).alias("inserted"),
            F.count_if(F.col("earlier_runs") > 0).alias("updated"),
            F.sum("undated").alias("undated"),
        )
        .withColumn(
            "table_rows",
            F.sum("inserted").over(Window.partitionBy("entity").orderBy("run_date")),
        )
    )


def validate_load_counts(counts_df: DataFrame) -> None:
    """Raise unless, in every run, IDs <= records <= rows read and the table grew by the number of inserts."""
    rows_before = F.lag("table_rows", default=0).over(
        Window.partitionBy("entity").orderBy("run_date")
    )
    in_bounds = F.col("records").between(
        F.greatest(F.col("inserted") + F.col("updated"), "undated"), F.col("rows_read")
    )
    growth_matches = F.col("table_rows") == rows_before + F.col("inserted")
    invalid_row = (
        counts_df.withColumn("balanced", in_bounds & growth_matches)
        .filter("balanced IS NOT TRUE")
        .first()
    )
    if invalid_row:
        raise LoadReconciliationError(
            f"the counts of a load do not balance: {invalid_row.asDict()}"
        )


def find_late_records(deliveries_df: DataFrame) -> DataFrame:
    """Return the records that changed before their run's cursor, the maximum change timestamp of all prior runs.

    ``kind`` classifies what a cursor-based load would miss: a 'new_id', a 'missed_update', or nothing if 'stale'.
    """
    cursors_df = _get_prior_run_stats(deliveries_df, "entity").select(
        *_RUN_KEY, F.col("seen_until").alias("cursor_at")
    )
    # Safe to broadcast: there is only one cursor per entity and day.
    before_cursor_df = deliveries_df.join(F.broadcast(cursors_df), _RUN_KEY).filter(
        "changed_at < cursor_at"
    )
    late_df = Scratch(deliveries_df.sparkSession, "late").keep(
        before_cursor_df.distinct()
    )

    # Late records are rare, so filter the delivery history to their IDs.
    history_df = semi_join(deliveries_df, late_df.select("id").distinct(), "id")
    prior_df = _get_prior_run_stats(history_df, "id", "entity").withColumnsRenamed(
        {"entity": "feed", "run_date": "run"}
    )
    same_run = (F.col("entity") == F.col("feed")) & (F.col("run_date") == F.col("run"))
    kind = (
        F.when(F.col("seen_in") == 0, "new_id")
        .when(F.col("seen_until") >= F.col("changed_at"), "stale")
        .otherwise("missed_update")
    )
    return (
        lookup(late_df, prior_df, "id", where=same_run)
        .select(
            "entity",
            "record_no",
            "id",
            "run_date",
            "changed_at",
            "cursor_at",
            kind.alias("kind"),
        )
        .withColumnRenamed("changed_at", "updated_at")
    )


def _get_prior_run_stats(deliveries_df: DataFrame, *key_cols: str) -> DataFrame:
    """For each key and run, return the number of prior runs containing the key and its latest change time in them."""
    prior_window = (
        Window.partitionBy(*key_cols)
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deliveries_df.groupBy(*key_cols, "run_date")
        .agg(F.max("changed_at").alias("latest"))
        .withColumns(
            {
                "seen_in": F.count("*").over(prior_window),
                "seen_until": F.max("latest").over(prior_window),
            }
        )
    )
