"""Incremental, reversible line-level deduplication across documents.

A ``LineIndex`` stores three tables in a shared folder:

- ``references``: which documents contain each line, so ownership can be reassigned when a document is deleted.
- ``counts``: per line, the exact number of documents containing it (``holders``) and their lowest id (``owner``).
- ``filters``: per shard, a cuckoo filter of the lines found in two or more documents, at about four bytes per line.

Most lines are unique, so the filter rejects them before the join with the counts, which gives an exact answer for the
rest. The counts also determine when a line is added to or removed from a filter, so a key that was never inserted is
never removed. The index does not modify texts: after any sequence of inserts and deletes, it gives the same results as
an index built from the remaining documents.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.batches import limit_batch_bytes
from tillhouse.llm.cuckoo import CuckooFilter
from tillhouse.llm.documents import (
    IDENTITY_COLUMNS,
    doc_key,
    identity_columns,
    null_safe_join,
    materialize_for_join,
    get_shuffle_partitions,
    text_or_empty,
    unpack_row,
    join_findings,
)
from tillhouse.llm.expressions import with_computed_columns
from tillhouse.sources.folders import Folder, Scratch, new_shared_folder
from tillhouse.sources.literals import create_empty_df

# A line's key is a 128-bit digest. The high half selects the shard, and the low half goes into that shard's filter.
_LINE_KEY_COLUMNS = ("high", "low")
_SCHEMAS = {
    "references": "high long, low long, doc_key long, change long",
    "counts": "high long, low long, holders long, owner long, was_shared boolean, version long",
    "filters": "shard long, buckets long, room long, slots binary",
}
_BATCH_BYTES = 8 << 20
_PROBES_PER_GROUP = 1_000_000


def drop_shared_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Deduplicate lines across documents using a temporary index. See ``LineIndex.apply``."""
    spark = docs.sparkSession
    return LineIndex(
        spark, new_shared_folder(spark, "line-index"), min_length
    ).insert_and_apply(docs)


class LineIndex:
    """A single-writer line index stored in a folder. Updates are atomic and idempotent.

    ``min_length`` and ``shards`` are fixed by the first commit. A shard's filter and its updates must fit in one task,
    so allow one shard for every few million shared lines. The default is one shard per shuffle partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int = 10,
        shards: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._scratch = Scratch(spark, "lines")
        initial_state = {
            "version": 0,
            "min_length": min_length,
            "shards": shards or get_shuffle_partitions(spark),
        }
        latest_manifest = self._folder.last_matching("version-*.json")
        self._state = (
            json.loads(self._folder.read_text(latest_manifest))
            if latest_manifest
            else initial_state | dict.fromkeys(_SCHEMAS, [])
        )

    def insert(self, docs: DataFrame) -> None:
        """Index each document's lines under its id. To update a document, delete its id first."""
        self._insert(self._lines(docs))

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove all line references for each ``doc_id``. Unknown ids are ignored."""
        self._commit(
            self._references(doc_ids.select(doc_key())).withColumn(
                "change", F.lit(-1).cast("long")
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Drop lines owned by another document from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

        Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least ``min_length``
        code points that appears in multiple indexed documents is kept only in the one with the lowest id, which
        retains all its occurrences.

        A null or empty text counts as one empty line and is unchanged. Long texts and lines are not truncated. Rows
        with the same id, including null, count as one document and are not deduplicated against each other. Empty
        input returns an empty DataFrame, and an empty index drops nothing.
        """
        return self._apply(docs, self._lines(docs))

    def insert_and_apply(self, docs: DataFrame) -> DataFrame:
        """Run ``insert`` and ``apply`` on a new batch, hashing its lines only once."""
        lines = self._lines(docs)
        self._insert(lines)
        return self._apply(docs, lines)

    def counts(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the ``holders`` count and ``owner`` of each indexed line, optionally filtered to ``keys``."""
        line_counts = self._among(self._table("counts"), keys)
        if len(self._state["counts"]) > 1:
            latest_values = (
                F.max_by(name, "version").alias(name) for name in ("holders", "owner")
            )
            line_counts = line_counts.groupBy(*_LINE_KEY_COLUMNS).agg(*latest_values)
        return line_counts.filter("holders > 0").select(
            *_LINE_KEY_COLUMNS, "holders", "owner"
        )

    def compact(self) -> None:
        """Compact all changes into one set of tables, so reads no longer need to merge them."""
        counts = self.counts().withColumns(
            {"was_shared": F.col("holders") > 1, "version": F.lit(0).cast("long")}
        )
        references = self._references().withColumn("change", F.lit(1).cast("long"))
        self._publish(
            references=[self._write("references", references)],
            counts=[self._write("counts", counts)],
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            *identity_columns(), text_or_empty().cast("binary").alias("text")
        )
        schema = "doc_key long, text_crc long, line int, high long, low long"
        return self._scratch.keep(
            texts.mapInArrow(
                partial(_hash_lines, min_length=self._state["min_length"]), schema
            )
        )

    def _insert(self, lines: DataFrame) -> None:
        existing_refs = self._references(lines.select("doc_key"))
        new_refs = (
            lines.select(*existing_refs.columns)
            .distinct()
            .join(existing_refs, existing_refs.columns, "left_anti")
        )
        self._commit(new_refs.withColumn("change", F.lit(1).cast("long")))

    def _apply(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        owners = self.counts(self._passing(lines)).filter("holders > 1").drop("holders")
        dropped_lines = (
            null_safe_join(
                lines, materialize_for_join(owners, self._scratch), _LINE_KEY_COLUMNS
            )
            .filter("doc_key != owner")
            .groupBy(*IDENTITY_COLUMNS)
            .agg(F.collect_set("line").alias("dropped"))
        )
        split_docs = with_computed_columns(
            join_findings(docs, dropped_lines),
            lines=F.split(F.coalesce("row.text", F.lit("")), "\n"),
        )
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        deduped_text = F.array_join(
            F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
        )
        return unpack_row(
            split_docs,
            text=F.coalesce(deduped_text, "row.text"),
            n_lines=F.size("lines").cast("long"),
            n_dropped=F.zeroifnull(F.array_size("dropped")).cast("long"),
        )

    def _passing(self, lines: DataFrame) -> DataFrame:
        """Return the distinct keys that match their shard's filter. Large inputs use several probe groups per shard."""
        n_groups = lines.count() // (self._state["shards"] * _PROBES_PER_GROUP) + 1
        keys = (
            lines.select(*_LINE_KEY_COLUMNS)
            .distinct()
            .select("*", self._shard(), F.pmod("low", F.lit(n_groups)).alias("group"))
        )
        group_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1)))
        filters = self._table("filters").withColumn("group", group_ids)
        cogrouped = keys.groupBy("shard", "group").cogroup(
            filters.groupBy("shard", "group")
        )
        return cogrouped.applyInArrow(_probe_filter, "high long, low long")

    def _commit(self, changes: DataFrame) -> None:
        """Write the reference changes, recompute counts for the affected lines, and update the filters."""
        reference_parts = [
            *self._state["references"],
            self._write("references", changes),
        ]
        affected_keys = (
            self._table("references", reference_parts[-1:]).select(*_LINE_KEY_COLUMNS)
            if len(reference_parts) > 1
            else None
        )
        active_doc_key = F.when(F.col("change") > 0, F.col("doc_key"))
        updated_counts = (
            self._netted(reference_parts, affected_keys)
            .groupBy(*_LINE_KEY_COLUMNS)
            .agg(
                F.count(active_doc_key).alias("holders"),
                F.min(active_doc_key).alias("owner"),
            )
            .join(
                self.counts(affected_keys).select(
                    *_LINE_KEY_COLUMNS, F.col("holders").alias("before")
                ),
                list(_LINE_KEY_COLUMNS),
                "left",
            )
            .withColumn("was_shared", F.zeroifnull("before") > 1)
            .withColumn("version", F.lit(self._state["version"] + 1).cast("long"))
        )
        counts_part = self._write("counts", updated_counts)
        filters_part = self._write(
            "filters", self._updated_filters(self._table("counts", [counts_part]))
        )
        self._publish(
            references=reference_parts,
            counts=[*self._state["counts"], counts_part],
            filters=[filters_part],
        )

    def _updated_filters(self, updated_counts: DataFrame) -> DataFrame:
        """Return updated filters. Any that would overflow are rebuilt from the exact counts at twice the size needed."""
        is_shared = F.col("holders") > 1
        filters = self._table("filters")
        change_columns = (self._shard(), "low", is_shared.alias("enters"))
        membership_changes = updated_counts.filter(
            is_shared != F.col("was_shared")
        ).select(*change_columns)
        full_shards = (
            membership_changes.groupBy("shard")
            .agg(F.sum(F.when(F.col("enters"), 1).otherwise(-1)).alias("growth"))
            .join(filters.select("shard", "room"), "shard")
            .filter("growth > room")
            .select("shard")
        )
        existing_entries = self.counts().filter(is_shared).select(*change_columns)
        changes = membership_changes.unionByName(
            null_safe_join(existing_entries, full_shards, ["shard"], "left_semi")
        )
        cogrouped = changes.groupBy("shard").cogroup(
            null_safe_join(filters, full_shards, ["shard"], "left_anti").groupBy(
                "shard"
            )
        )
        return cogrouped.applyInArrow(_update_filter, _SCHEMAS["filters"])

    def _references(self, keys: DataFrame | None = None) -> DataFrame:
        return (
            self._netted(self._state["references"], keys)
            .filter("change > 0")
            .drop("change")
        )

    def _netted(self, parts: list[str], keys: DataFrame | None) -> DataFrame:
        changes = self._among(self._table("references", parts), keys)
        return (
            changes.groupBy(*_LINE_KEY_COLUMNS, "doc_key").agg(
                F.sum("change").alias("change")
            )
            if len(parts) > 1
            else changes
        )

    @staticmethod
    def _among(df: DataFrame, keys: DataFrame | None) -> DataFrame:
        return (
            df
            if keys is None
            else null_safe_join(df, keys.distinct(), keys.columns, "left_semi")
        )

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self._state["shards"])).alias("shard")

    def _table(self, name: str, parts: list[str] | None = None) -> DataFrame:
        paths = [
            f"{self._folder.path}/{part}"
            for part in (self._state[name] if parts is None else parts)
        ]
        schema = StructType.fromDDL(_SCHEMAS[name])
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )

    def _write(self, name: str, df: DataFrame) -> str:
        part = f"{name}/{uuid4().hex}"
        df.select(*StructType.fromDDL(_SCHEMAS[name]).names).write.parquet(
            f"{self._folder.path}/{part}"
        )
        return part

    def _publish(self, **tables: list[str]) -> None:
        state = self._state | tables | {"version": self._state["version"] + 1}
        self._folder.publish_text(
            f"version-{state['version']:010}.json", json.dumps(state)
        )
        self._state = state


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        row_indices = []
        line_indices = []
        digests = bytearray()
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for line_index, line in enumerate(text.lower().split(b"\n")):
                normalized = line.strip()
                if (
                    len(normalized) >= 4 * min_length
                    or len(normalized.decode(errors="replace")) >= min_length
                ):
                    row_indices.append(row_index)
                    line_indices.append(line_index)
                    digests += blake2b(normalized, digest_size=16).digest()
        digest_halves = pa.Array.from_buffers(
            pa.int64(), 2 * len(line_indices), [None, pa.py_buffer(digests)]
        )
        yield (
            batch.select(IDENTITY_COLUMNS)
            .take(pa.array(row_indices, pa.int32()))
            .append_column("line", pa.array(line_indices, pa.int32()))
            .append_column("high", digest_halves[::2])
            .append_column("low", digest_halves[1::2])
        )


def _deserialize_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter.from_bytes(
        stored["slots"][0].as_py(), stored["buckets"][0].as_py()
    )


def _probe_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    cuckoo = (
        _deserialize_filter(stored) if len(stored) else CuckooFilter.with_capacity(0)
    )
    return keys.select(_LINE_KEY_COLUMNS).filter(
        cuckoo.contains(keys["low"].to_numpy())
    )


def _update_filter(
    shard: tuple[pa.Scalar, ...], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    hashes = changes["low"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    cuckoo = (
        _deserialize_filter(stored)
        if len(stored)
        else CuckooFilter.with_capacity(2 * is_insert.sum())
    )
    cuckoo.add(hashes[is_insert])
    cuckoo.remove(hashes[~is_insert])
    serialized = {
        "buckets": len(cuckoo.table),
        "room": cuckoo.room,
        "slots": cuckoo.table.tobytes(),
    }
    return pa.Table.from_pylist([{"shard": shard[0].as_py(), **serialized}])
