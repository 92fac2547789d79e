"""Helpers for reading feeds as streams and applying each micro-batch to warehouse tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import cached
from tillhouse.sources.entities import ENTITIES, PAGES_SCHEMA
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.folders import Folder
from tillhouse.sources.literals import create_empty_df
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def read_stream(feeds: Feeds, name: str, files_per_batch: int = 10_000) -> DataFrame:
    """Read an entity's feed, or 'api_pages', as a file stream with the declared schema."""
    schema = PAGES_SCHEMA if name == "api_pages" else ENTITIES[name].feed_schema
    path = feeds.verified({name} & ENTITIES.keys()).path(name)
    if Folder(feeds.spark, path).is_file():
        # The file stream source requires a directory or glob, so convert a single-file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        feeds.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that passes each micro-batch of ``rows`` to ``apply(batch_df, warehouse, label)``.

    The job resumes from the warehouse checkpoint for its ``name``. A batch replayed after a failure has the same
    ``label``, which tables use as an idempotency key to skip writes they have already committed.
    """

    name: str
    rows: DataFrame
    warehouse: Warehouse
    apply: Callable[[DataFrame, Warehouse, str], None]

    @property
    def checkpoint(self) -> str:
        """The checkpoint location where Spark tracks which files the job has read."""
        return f"{self.warehouse.root}/checkpoints/{self.name}"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start in the background. Run until stopped at interval ``every`` (e.g. '1 minute'), else until caught up."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.apply(
                batch_df,
                Warehouse(spark, self.warehouse.root),
                f"{query_id}/{batch_id}",
            )

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(apply_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def run(self, every: str | None = None) -> None:
        """Start the query and await termination. Output tables are created even if no files have arrived yet."""
        self.start(every).awaitTermination()
        spark = self.warehouse.spark
        if not Folder(spark, self.checkpoint).last_matching("commits/*"):
            self.apply(
                create_empty_df(spark, self.rows.schema), self.warehouse, "no files yet"
            )


def filter_new_rows(df: DataFrame, table: Table, id_col: str) -> DataFrame:
    """Return the rows whose ``id_col`` value is not already in the table."""
    if not table.exists():
        return df
    return df.join(
        table.current().read_matching(df, [id_col]).select(id_col).distinct(),
        id_col,
        "left_anti",
    )


def apply_totals_delta(
    table: Table, before_df: DataFrame, after_df: DataFrame, label: str
) -> None:
    """Update a table of per-key totals by retracting ``before_df`` and adding ``after_df``, once per ``label``."""
    measures = {name: dtype for name, dtype in after_df.dtypes if name not in table.key}

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).cast(dtype).alias(name) for name, dtype in measures.items())
        return df.groupBy(*table.key).agg(*sums)

    retractions_df = before_df.withColumns({name: -F.col(name) for name in measures})
    delta_df = sum_by_key(after_df.unionByName(retractions_df))
    if table.exists():
        with cached(delta_df):
            table.upsert(
                sum_by_key(
                    table.current().read_matching(delta_df).unionByName(delta_df)
                ),
                label,
            )
    else:
        table.upsert(delta_df, label)
