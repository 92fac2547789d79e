"""SCD Type 2 histories: one row per version of a key, valid over the interval [``valid_from``, ``valid_to``).

Three strategies are available. A snapshot history records the state seen by each periodic run and is never restated.
A change log history keeps every change, including late-arriving ones. A full-load history compares successive full
loads and detects deleted keys. Records have a change timestamp ``updated_at``, an ingestion date ``run_date``, and a
``record_no`` that breaks ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.merge import (
    first_per_key,
    latest_first_order,
    filter_by_batch_keys,
)
from tillhouse.operators.running import assign_range_ids
from tillhouse.operators.sifting import first_per_key_with_bloom_filter
from tillhouse.sources.folders import Scratch

_MAX_HOT_KEYS = 10_000


def get_latest_per_run(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key in each run, leaving at most one row per key per day."""
    return first_per_key_with_bloom_filter(
        records, [key, "run_date"], latest_first_order("updated_at")
    ).drop("record_no")


def build_snapshot_history(updates: DataFrame, key: str) -> DataFrame:
    """Build a history by applying runs in order. An update opens a version only if newer than all previous ones."""
    run_window = Window.partitionBy(key).orderBy("run_date")
    return (
        updates.withColumn(
            "_open_from",
            F.max("updated_at").over(
                run_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("coalesce(updated_at > _open_from, updated_at IS NOT NULL)")
        .withColumns(
            {
                "valid_from": F.col("updated_at"),
                "valid_to": F.lead("updated_at").over(run_window),
            }
        )
        .drop("_open_from", "run_date")
    )


def open_versions(records: DataFrame, key: str) -> DataFrame:
    """Return only the open versions that ``build_snapshot_history`` would produce, in a single shuffle.

    For each key, this is the record with the latest ``updated_at``, taken from the first run that delivered it.
    """
    return (
        first_per_key(
            records, [key], [F.desc("updated_at"), "run_date", F.desc("record_no")]
        )
        .filter("updated_at IS NOT NULL")
        .withColumns(
            {
                "valid_from": F.col("updated_at"),
                "valid_to": F.lit(None).cast("timestamp_ntz"),
            }
        )
        .drop("run_date", "record_no")
    )


def get_snapshot_upserts(history: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the rows to upsert into a history for new runs: the versions they open and the ones they close.

    Updates that are not newer than the open version are ignored, so reruns are idempotent. Keys without an update
    stay open.
    """
    affected = filter_by_batch_keys(history.filter("valid_to IS NULL"), updates, [key])
    existing = affected.drop("valid_from", "valid_to").withColumn(
        "_stored", F.lit(True)
    )
    # A stored version has no run_date, so it sorts before the new updates and is closed by the first of them.
    versions = build_snapshot_history(
        updates.unionByName(existing, allowMissingColumns=True), key
    )
    return versions.filter("_stored IS NULL OR valid_to IS NOT NULL").drop("_stored")


def collapse_unchanged_versions(
    history: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Project a snapshot history onto ``tracked_columns`` and merge consecutive versions with identical values."""
    time_window = Window.partitionBy(key).orderBy("valid_from")
    values = F.struct(*tracked_columns)
    return (
        history.withColumn("_before", F.lag(values).over(time_window))
        .filter(~F.equal_null("_before", values))
        .select(
            key,
            "valid_from",
            F.lead("valid_from").over(time_window).alias("valid_to"),
            *tracked_columns,
        )
    )


def build_history_from_log(
    records: DataFrame, key: str, hot_rows: int = 1000
) -> DataFrame:
    """Build one version per key and distinct ``updated_at``, numbered by ``version_no``, regardless of arrival order.

    Versions per key are unbounded, so the largest keys with over ``hot_rows`` records are range-partitioned by time
    and processed across many tasks. All other keys need a single shuffle; both paths produce the same rows.
    """
    counts = records.groupBy(key).count().filter(F.col("count") > hot_rows)
    top_keys = counts.orderBy(F.desc("count"), key).limit(_MAX_HOT_KEYS).select(key)
    hot_keys, hot_key_count = Scratch(records.sparkSession, "hot-keys").keep_and_count(
        top_keys
    )
    changes = records.withColumnRenamed("updated_at", "valid_from").filter(
        "valid_from IS NOT NULL"
    )

    def deduplicate_changes(df: DataFrame) -> DataFrame:
        return first_per_key(df, [key, "valid_from"], [F.desc("record_no")])

    regular_history = _link_versions(
        deduplicate_changes(
            changes.join(F.broadcast(hot_keys), key, "left_anti").repartition(key)
        ),
        key,
    )
    if not hot_key_count:
        return regular_history
    hot_versions = deduplicate_changes(
        changes.join(F.broadcast(hot_keys), key, "left_semi")
    )
    return regular_history.unionByName(_link_versions_by_range(hot_versions, key))


def _link_versions(versions: DataFrame, *partition_by: str) -> DataFrame:
    time_window = Window.partitionBy(*partition_by).orderBy("valid_from")
    return versions.withColumns(
        {
            "valid_to": F.lead("valid_from").over(time_window),
            "version_no": F.row_number().over(time_window),
        }
    )


def _link_versions_by_range(versions: DataFrame, key: str) -> DataFrame:
    """Link a key's versions within each time range, then across ranges using one summary row per range."""
    partitioned = assign_range_ids(versions, key, "valid_from")
    range_window = Window.partitionBy(key).orderBy("_range")
    range_summaries = (
        partitioned.groupBy(key, "_range")
        .agg(F.count("*").alias("versions"), F.min("valid_from").alias("starts"))
        .select(
            key,
            "_range",
            (F.sum("versions").over(range_window) - F.col("versions")).alias("_before"),
            F.lead("starts").over(range_window).alias("_next"),
        )
    )
    return (
        _link_versions(partitioned, key, "_range")
        .join(range_summaries, [key, "_range"])
        .withColumn("valid_to", F.coalesce("valid_to", "_next"))
        .withColumn("version_no", (F.col("_before") + F.col("version_no")).cast("int"))
        .drop("_range", "_before", "_next")
    )


def build_history_from_full_loads(records: DataFrame, key: str) -> DataFrame:
    """Build a history with ``opened_on``, ``closed_on`` and ``close_reason`` from one full load per ``run_date``.

    A version closes as 'changed' when a load has a later ``updated_at`` (null counts as earliest), and as 'missing'
    when the key is absent from a load. A key that reappears opens a new version.
    """
    # One row per load date, so both the unpartitioned window and the broadcast stay small.
    load_window = Window.orderBy("run_date")
    load_columns = {
        "_list_no": F.row_number().over(load_window),
        "_next_list": F.lead("run_date").over(load_window),
    }
    loads = F.broadcast(records.select("run_date").distinct().withColumns(load_columns))

    # Gaps and islands: an island (_stint) is a sequence of consecutive loads that all contain the key.
    island_id = F.col("_list_no") - F.row_number().over(
        Window.partitionBy(key).orderBy("run_date")
    )
    island_window = Window.partitionBy(key, "_stint")
    ordered_island_window = island_window.orderBy("run_date")
    # Inside a struct, null compares as lower than any timestamp.
    change_time = F.struct("updated_at")
    return (
        get_latest_per_run(records, key)
        .join(loads, "run_date")
        .withColumn("_stint", island_id)
        .withColumn(
            "_open",
            F.max(change_time).over(
                ordered_island_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "_missed_on", F.max_by("_next_list", "run_date").over(island_window)
        )
        .filter(F.isnull("_open") | (change_time > F.col("_open")))
        .withColumn("_changed_on", F.lead("run_date").over(ordered_island_window))
        .select(
            key,
            F.col("run_date").alias("opened_on"),
            F.coalesce("_changed_on", "_missed_on").alias("closed_on"),
            F.when(F.isnotnull("_changed_on"), "changed")
            .when(F.isnotnull("_missed_on"), "missing")
            .alias("close_reason"),
            *(
                column
                for column in records.columns
                if column not in (key, "run_date", "record_no")
            ),
        )
    )
