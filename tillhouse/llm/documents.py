"""Document identity keys, and helpers for joining per-document results back to the input rows.

All operators follow these conventions:

- Documents are identified by both id and text. Duplicate rows count as one document and get the same result;
  different texts with the same id are different documents. Null ids sort last.
- Other columns pass through regardless of name, except that a result column replaces an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.sources.folders import Scratch

IDENTITY_COLUMNS = ("doc_key", "text_crc")
NULL_KEY = 2**63 - 1
MAX_BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def doc_key() -> Column:
    """Return ``doc_id`` as a long, replacing null with ``NULL_KEY``."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_KEY)).alias("doc_key")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def identity_columns() -> list[Column]:
    """Return the expressions for ``IDENTITY_COLUMNS``. The checksum only distinguishes texts that share an id."""
    return [doc_key(), F.crc32(text_or_empty()).alias("text_crc")]


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, *names: str, **results: ColumnOrName) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing the result columns given by name or keyword."""
    fields = [*zip(names, names), *results.items()]
    row = reduce(
        lambda acc, field: acc.withField(field[0], as_column(field[1])),
        fields,
        F.col("row"),
    )
    return rows.select(row.alias("row")).select("row.*")


def null_safe_join(
    rows: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the key columns using null-safe equality.

    The null-safe comparison also forces a separate shuffle on each side, which Spark needs to split a skewed key.
    """
    right_aliases = {name: f"other_{name}" for name in key}
    condition = [F.equal_null(name, alias) for name, alias in right_aliases.items()]
    return rows.join(right_df.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def materialize_for_join(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Write a DataFrame to scratch, adding a broadcast hint if its observed size is at most ``MAX_BROADCAST_BYTES``."""
    observation = Observation()
    materialized_df = scratch.keep(
        df.observe(
            observation,
            F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("bytes"),
        )
    )
    return (
        F.broadcast(materialized_df)
        if (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join each document's packed ``row`` to ``findings``, which must be unique on ``IDENTITY_COLUMNS``.

    If ``findings`` is small it is broadcast, which avoids shuffling the document text.
    """
    lookup_df = materialize_for_join(findings, Scratch(docs.sparkSession, "findings"))
    return null_safe_join(
        docs.select(pack_row(), *identity_columns()), lookup_df, IDENTITY_COLUMNS, how
    )
