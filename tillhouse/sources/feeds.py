"""Readers for a directory of ERP extracts: eight feeds, the landed API pages and the extractor's watermarks."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from datetime import MAXYEAR, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.readers import read_time
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.merge import first_per_key, latest_first_order, union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.entities import ENTITIES, PAGES_SCHEMA, WATERMARKS_SCHEMA
from tillhouse.sources.folders import Folder

_DELIVERY_COLUMNS = ("run_date", "record_no")


def with_change_time(df: DataFrame) -> DataFrame:
    """Add ``changed_at`` by parsing ``updated_at`` as a UTC timestamp. Unparseable values become null."""
    return df.withColumn("changed_at", read_time("updated_at"))


def changed_between(
    df: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Filter to records whose ``changed_at`` falls within an inclusive UTC range.

    A predicate on a parsed timestamp cannot be pushed down to Parquet, so a looser one on the raw string is added:
    the local date in any time zone is within one day of the UTC date. Strings with a leading space sort before '!'
    and always pass the pushdown filter.
    """
    updated_at = F.col("updated_at")
    changed_at = F.col("changed_at")
    exact_filter = changed_at >= timestamp_literal(start)
    pushdown_filter = updated_at >= F.date_sub(
        F.to_date(timestamp_literal(start)), 1
    ).cast("string")
    if end:
        exact_filter &= changed_at <= timestamp_literal(end)
        if end.year < MAXYEAR:
            pushdown_filter &= updated_at < (end.date() + timedelta(days=2)).isoformat()
    return df.filter((pushdown_filter | (updated_at < "!")) & exact_filter)


def union_entities(
    build_df: Callable[[str], DataFrame], entities: Iterable[str] = ENTITIES
) -> DataFrame:
    """Union one DataFrame per entity, adding ``entity`` as the first column."""
    return union_all(
        build_df(entity).select(F.lit(entity).alias("entity"), "*")
        for entity in entities
    )


@dataclass(frozen=True)
class Feeds:
    """Reader for the ``erp_<name>.parquet`` files or directories under ``folder``.

    A feed is a log of all delivered records: ``run_date`` is the extraction date and ``record_no`` is the delivery
    sequence number. An id reappears with each change, and rows with the same ``record_no`` are exact duplicates.
    """

    spark: SparkSession
    folder: str
    after_run: date | None = None
    through_run: date | None = None
    _checked: set[str] = field(default_factory=set, compare=False, repr=False)

    def after(self, run_date: date) -> Feeds:
        """Return a copy restricted to runs after ``run_date``."""
        return replace(self, after_run=run_date)

    def through(self, run_date: date) -> Feeds:
        """Return a copy restricted to runs on or before ``run_date``."""
        return replace(self, through_run=run_date)

    def path(self, name: str) -> str:
        """Return the path of an entity's feed, 'api_pages' or 'watermarks'."""
        return f"{self.folder}/erp_{name}.parquet"

    def records(self, entity: str) -> DataFrame:
        """Read an entity's delivered records and add ``changed_at``. Raises if the feed is missing a column."""
        df = self._scan(entity)
        if self.after_run:
            df = df.filter(F.col("run_date") > self.after_run)
        if self.through_run:
            df = df.filter(F.col("run_date") <= self.through_run)
        return with_change_time(df)

    def current(self, entity: str) -> DataFrame:
        """Return the latest record per id by ``changed_at``, breaking ties by the highest ``record_no``."""
        return first_per_key(self.records(entity), ["id"], latest_first_order())

    def last_run(self, entities: Iterable[str] = ENTITIES) -> date | None:
        """Return the date of the latest run that delivered a record for any of the entities."""
        run_dates_df = union_all(
            self.records(entity).select("run_date") for entity in entities
        )
        return run_dates_df.agg(F.max("run_date")).first()[0]

    def pages(self) -> DataFrame:
        """Read the API responses of the pending run, which has not been landed yet."""
        return self.spark.read.schema(PAGES_SCHEMA).parquet(self.path("api_pages"))

    def watermarks(self) -> DataFrame:
        """Read the extractor's watermarks from before the pending run."""
        return self.spark.read.schema(WATERMARKS_SCHEMA).parquet(
            self.path("watermarks")
        )

    def verified(self, entities: Iterable[str] = ENTITIES) -> Feeds:
        """Validate that all declared columns exist and return ``self``. Missing ones would otherwise read as null."""
        run_concurrently(self.spark, self._scan, entities)
        return self

    def _scan(self, entity: str) -> DataFrame:
        df = self.spark.read.schema(ENTITIES[entity].feed_schema).parquet(
            self.path(entity)
        )
        if entity not in self._checked:
            self._check(entity)
        return df

    def _check(self, entity: str) -> None:
        """Validate columns from a footer, falling back to a Spark job for partition columns such as ``run_date``."""
        actual_columns = Folder(self.spark, self.path(entity)).parquet_columns()
        if not {*ENTITIES[entity].columns, *_DELIVERY_COLUMNS} <= set(actual_columns):
            try:
                actual_columns = self.spark.read.parquet(self.path(entity)).columns
            except AnalysisException as error:
                # The feed directory may not contain any files yet.
                if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                    return
                raise
        ENTITIES[entity].require_columns(actual_columns, also=_DELIVERY_COLUMNS)
        self._checked.add(entity)
