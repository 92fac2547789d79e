"""Joins between a large table with skewed keys and a lookup or dimension table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.folders import Scratch


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` on the string column ``key``. ``table`` should have at most a few rows per key.

    No broadcast is forced: Spark broadcasts ``table`` if it turns out to be small enough, and otherwise shuffles and
    splits skewed partitions, including that of the null key. Splitting requires both sides to come directly from a
    shuffle, which is not true of a table just aggregated to one row per key. Casting the join keys to binary gives
    that side its own shuffle, and stops downstream stages from relying on a partitioning that the split would break.
    """
    keys_match = F.col(key).cast("binary") == F.col("_match").cast("binary")
    condition = keys_match if where is None else keys_match & where
    return df.join(table.withColumnRenamed(key, "_match"), condition, how).drop(
        "_match"
    )


def semi_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``table``, which should be unique on that key."""
    return lookup(df, table.select(key), key, "left_semi")


def find_orphans(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or missing from ``table``, which should be unique on that key."""
    return lookup(df, table.select(key), key, "left_anti")


def join_current(
    df: DataFrame, dimension: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Add ``columns`` from each key's current version in an SCD Type 2 dimension, or nulls if there is none."""
    return lookup(df, dimension.filter("is_current").select(key, *columns), key)


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    bucket_threshold: int = 16,
) -> DataFrame:
    """Join each row to the version valid at ``time_column``, over the interval [``valid_from``, ``valid_to``).

    This is a left join: rows with no valid version get nulls. The versions of a key must not overlap.

    The keys with the most rows also change most often, and joining on the key alone would compare each of their rows
    with each of their versions. So the history of a key with more than ``bucket_threshold`` versions is split into as
    many equal-width time buckets as it has versions, and a row is compared only with the versions that overlap its
    bucket. This at most doubles those versions, and spreads the key's rows over as many tasks as it has buckets.

    ``versions`` is read twice, so it is first checkpointed to scratch storage: pass only the columns you need.
    """
    versions = Scratch(versions.sparkSession, "versions").keep(versions)
    long_histories = (
        versions.groupBy(key)
        .agg(
            F.count("*").alias("_slices"),
            F.min("valid_from").alias("_first"),
            F.max("valid_from").alias("_last"),
        )
        .filter(F.col("_slices") > bucket_threshold)
    )
    buckets = F.explode(
        F.sequence(_time_bucket("valid_from"), _time_bucket("valid_to"))
    )
    bucketed_versions = lookup(versions, long_histories, key).select(
        *versions.columns, buckets.alias("_touched")
    )
    bucketed_rows = lookup(df, long_histories, key).select(
        *df.columns, _time_bucket(time_column).alias("_slice")
    )
    is_valid = (F.col(time_column) >= F.col("valid_from")) & (
        F.isnull("valid_to") | (F.col(time_column) < F.col("valid_to"))
    )
    in_bucket = F.col("_slice") == F.col("_touched")
    return lookup(
        bucketed_rows, bucketed_versions, key, where=in_bucket & is_valid
    ).drop("_slice", "_touched")


def _time_bucket(time_column: str) -> Column:
    """Return the index of the time bucket containing a timestamp. Short histories use only bucket 0."""
    first, last = F.col("_first"), F.col("_last")
    # least() skips nulls, so the null valid_to of an open version maps to the last bucket.
    offset_seconds = (F.greatest(F.least(time_column, last), first) - first).cast(
        "long"
    )
    return F.zeroifnull(
        F.floor(offset_seconds / ((last - first).cast("long") + 1) * F.col("_slices"))
    )
