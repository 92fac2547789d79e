"""Helpers for building small DataFrames of job state or configuration."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Embed rows as a literal in the query plan, avoiding the Python workers that ``createDataFrame`` would start."""
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    records = F.from_json(
        F.lit(rows_json), f"ARRAY<STRUCT<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it can be eliminated."""
    return (
        spark.range(0)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    )
