"""Versioned Parquet tables that support overwrite, append and upsert with snapshot isolation for readers.

Plain Parquet has no ``MERGE``, and a failed overwrite destroys the table. Each write therefore goes to a new
directory and is committed only once a numbered version manifest lists it::

    orders/commit=0000000001-3f2a9c1e/    base data
    orders/commit=0000000002-8b07d4aa/    rows inserted or updated since
    orders/_versions/0000000002.json      manifest with the table's commit directories and schema

Files are never modified or deleted. A failed write leaves the previous version readable, a DataFrame keeps reading
the version it was created from, and an upsert writes only its batch instead of rewriting the table.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.merge import (
    first_per_key,
    latest_first_order,
    get_superseding_rows,
    sort_globally,
    upsert,
    filter_by_batch_keys,
)
from tillhouse.operators.sifting import (
    apply_bloom_filter,
    split_by_bloom_filter,
    first_per_key_with_bloom_filter,
)
from tillhouse.sources.folders import Folder
from tillhouse.sources.literals import create_empty_df

VERSIONS_FOLDER = "_versions"

# Compaction skips a commit while it is this many times larger than all later commits combined.
_COMPACTION_SIZE_RATIO = 4
_MAX_PUSHDOWN_VALUES = 256
# Below this size, shuffling a commit is faster than building a Bloom filter for it.
_BLOOM_FILTER_MIN_BYTES = 1 << 18
# Hex keys and numeric strings use few distinct characters, which Snappy does not exploit.
_CODEC = "zstd"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to a table during this job's write. The other job's commit is preserved."""


def _build_pushdown_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a literal predicate covering the batch's values of ``column``, so Parquet can skip files and pages.

    Small value sets use equality predicates. Larger ones touch most pages anyway, so only a min/max range is used.
    """
    quoted_col = f"`{column}`"
    dtype = batch_df.schema[column].dataType.simpleString()

    # Collect values as strings to avoid converting timestamps between the Python and session time zones. Hex encoding
    # lets them be embedded in one SQL expression, whereas the Column API would make thousands of JVM calls.
    def to_hex(value: Column) -> Column:
        return F.hex(value.cast("string"))

    def to_literal(hex_value: str | None) -> str:
        return (
            "NULL"
            if hex_value is None
            else f"CAST(CAST(X'{hex_value}' AS STRING) AS {dtype})"
        )

    hex_rows = (
        batch_df.select(to_hex(F.col(column)))
        .distinct()
        .limit(_MAX_PUSHDOWN_VALUES + 1)
        .collect()
    )
    if len(hex_rows) <= _MAX_PUSHDOWN_VALUES:
        conditions = [
            f"{quoted_col} IS NULL" if v is None else f"{quoted_col} = {to_literal(v)}"
            for (v,) in hex_rows
        ]
        return F.expr(_build_or_tree(conditions))
    low, high = map(
        to_literal, batch_df.agg(to_hex(F.min(column)), to_hex(F.max(column))).first()
    )
    return F.expr(
        f"{quoted_col} >= {low} AND {quoted_col} <= {high} OR {quoted_col} IS NULL"
    )


def _build_or_tree(conditions: Sequence[str]) -> str:
    """Build a balanced OR tree. Parquet checks each term against page statistics, but only an IN list's min and max."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    return f"({_build_or_tree(conditions[::2])} OR {_build_or_tree(conditions[1::2])})"


@dataclass(frozen=True)
class Version:
    """A table snapshot, defined by its commit directories, oldest first. For each key, the latest commit wins."""

    table: Table
    number: int = 0
    commits: Sequence[str] = ()
    schema: StructType | None = None
    label: str | None = None

    def read(self) -> DataFrame:
        """Read all rows. For a large base commit, only rows that later commits may have replaced are shuffled."""
        base, deltas = self.commits[:1], self.commits[1:]
        if not (self.table.key and deltas):
            return self._scan(self.commits).select(*self.schema.names)
        changes_df = (
            self._winners(self._scan(deltas)) if len(deltas) > 1 else self._scan(deltas)
        )
        if not self._is_large(base):
            return upsert(self._scan(base), changes_df, self.table.key).select(
                *self.schema.names
            )
        candidates_df, unchanged_df = split_by_bloom_filter(
            self._scan(base), self._scan(deltas), self.table.key
        )
        return unchanged_df.unionByName(
            upsert(candidates_df, changes_df, self.table.key)
        ).select(*self.schema.names)

    def read_matching(
        self, batch_df: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Read the rows that match the batch on the table key, or on the subset of it given in ``join_keys``.

        Files and pages are skipped using statistics on the first join key, and the remaining rows are filtered before
        commits are merged. A small batch therefore never shuffles a large table, provided Spark knows it is small:
        it should be read from files or cached.
        """
        key = self.table.key
        if key and not set(join_keys) <= set(key):
            raise ValueError(
                f"{', '.join(join_keys)} is not part of the key of {self.table.path}"
            )
        matched_df = self._matching(batch_df, join_keys or key)
        return (
            self._winners(matched_df) if key and len(self.commits) > 1 else matched_df
        ).select(*self.schema.names)

    def part(self, start: int, stop: int | None = None) -> Version:
        """Return a copy of this version containing only ``commits[start:stop]``."""
        return dataclasses.replace(self, commits=self.commits[start:stop])

    def _matching(self, batch_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        stored_df = self._scan(self.commits)
        if not self.commits:
            return stored_df
        df = stored_df.filter(_build_pushdown_filter(batch_df, join_keys[0]))
        keys_df = batch_df.select(*join_keys)
        if (
            self._is_large(self.commits)
            and keys_df.dtypes == df.select(*join_keys).dtypes
        ):
            df = apply_bloom_filter(df, keys_df, join_keys)
        return filter_by_batch_keys(df, keys_df.distinct(), join_keys)

    def _is_large(self, commits: Sequence[str]) -> bool:
        return any(
            self.table._folder.size(name) >= _BLOOM_FILTER_MIN_BYTES for name in commits
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.table.key, [F.desc("commit")])

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        spark, path = self.table.spark, self.table.path
        if not commits:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(
            StructType(list(self.schema)).add("commit", "string")
        ).option("basePath", path)
        return reader.parquet(*(f"{path}/{name}" for name in commits))


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table at ``path``. If ``key`` is set, it holds one row per key.

    ``partition_by`` lists the partition columns. ``sort_by`` sorts each write across and within its files, so a filter
    on the first sort column can use Parquet statistics to skip most files, and most pages in the remaining files.
    ``page_rows`` is the row limit per Parquet page.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    page_rows: int = 20_000
    max_commits: int = 16

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest_file() is not None

    def current(self) -> Version:
        """Return the current snapshot, which is unaffected by later writes."""
        version = self._latest()
        if not version.commits:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return version

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.current().read()

    def last_write(self) -> tuple[Version, DataFrame]:
        """Return the base snapshot of the latest commit and the rows that commit wrote."""
        version = self.current()
        return version.part(0, -1), version.part(-1).read()

    def presorted(self) -> Table:
        """Return a copy that skips sorting on write, avoiding a shuffle when the input is already sorted."""
        return dataclasses.replace(self, sort_by=())

    def replace(self, df: DataFrame, label: str | None = None) -> Table:
        """Overwrite the table with ``df``. The ``label`` is stored with the new version to record its provenance."""
        self._commit(self._latest().part(0, 0), df, label)
        return self

    def append(self, df: DataFrame, label: str | None = None) -> Table:
        """Append rows to a table without a key. Retrying the last write with the same ``label`` is a no-op."""
        if self.key:
            raise ValueError(
                f"the table at {self.path} has a key; upsert into it instead"
            )
        return self._add(df, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> Table:
        """Insert or replace whole rows by key. Keys must be unique in ``df``. ``label`` works as in ``append``."""
        if not self.key:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        return self._add(df, label)

    def upsert_newer(
        self, df: DataFrame, time_col: str, label: str | None = None
    ) -> Table:
        """Upsert each key's latest record if it is newer than the stored one, by ``time_col`` and then ``record_no``.

        The result is the same regardless of how the records are batched, ordered or duplicated.
        """
        if self.exists():
            latest_df = get_superseding_rows(
                df, self.current().read_matching(df), self.key, [time_col, "record_no"]
            )
        else:
            latest_df = first_per_key_with_bloom_filter(
                df, self.key, latest_first_order(time_col)
            )
        return self.upsert(latest_df, label)

    def single_folder(self) -> str:
        """Return one plain Parquet directory with all current rows for external readers, compacting if necessary."""
        version = self.current()
        if len(version.commits) > 1:
            version = self._compact(version, settled=0)
        return f"{self.path}/{version.commits[0]}"

    def superseded_folders(self) -> list[str]:
        """List the commit directories that new readers no longer need, for an external retention job to delete."""
        active_commits = self._latest().commits
        older_commits = (
            name
            for name in self._folder.matching("commit=*")
            if name < max(active_commits, default="")
        )
        return [
            f"{self.path}/{name}"
            for name in older_commits
            if name not in active_commits
        ]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _latest_file(self) -> str | None:
        return self._folder.last_matching(f"{VERSIONS_FOLDER}/*.json")

    def _latest(self) -> Version:
        if not (manifest_path := self._latest_file()):
            return Version(self)
        manifest = json.loads(self._folder.read_text(manifest_path))
        schema = StructType.fromJson(manifest["schema"])
        return Version(
            self, manifest["number"], manifest["commits"], schema, manifest["label"]
        )

    def _add(self, df: DataFrame, label: str | None) -> Table:
        version = self._latest()
        if label is not None and version.label == label:
            return self
        if version.commits and (missing := set(version.schema.names) - set(df.columns)):
            raise ValueError(
                f"the rows for {self.path} lack the column(s) {', '.join(sorted(missing))}"
            )
        if len(version.commits) >= self.max_commits:
            version = self._compact(version, self._settled(version.commits))
        self._commit(version, df, label)
        return self

    def _settled(self, commits: Sequence[str]) -> int:
        """Count the oldest commits to exclude from compaction, so that small batches never rewrite a large table."""
        sizes = [self._folder.size(name) for name in commits]
        skipped = 0
        while skipped < len(sizes) - 2 and sizes[
            skipped
        ] > _COMPACTION_SIZE_RATIO * sum(sizes[skipped + 1 :]):
            skipped += 1
        return skipped

    def _compact(self, version: Version, settled: int) -> Version:
        return self._commit(
            version.part(0, settled), version.part(settled).read(), version.label
        )

    def _commit(
        self, base_version: Version, df: DataFrame, label: str | None
    ) -> Version:
        """Write ``df`` as a new commit on top of ``base_version`` and publish the next version's manifest."""
        number = base_version.number + 1
        commits = [*base_version.commits, f"commit={number:010d}-{uuid4().hex[:8]}"]
        output_df = (
            sort_globally(df, *self.partition_by, *self.sort_by) if self.sort_by else df
        )
        writer = output_df.write.option(
            "parquet.page.row.count.limit", self.page_rows
        ).option("compression", _CODEC)
        writer.parquet(
            f"{self.path}/{commits[-1]}", partitionBy=list(self.partition_by) or None
        )
        manifest = {
            "number": number,
            "commits": commits,
            "schema": df.schema.jsonValue(),
            "label": label,
        }
        try:
            self._folder.publish_text(
                f"{VERSIONS_FOLDER}/{number:010d}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job has written version {number} of {self.path}"
            ) from error
        return Version(self, number, commits, df.schema, label)
