"""Write and read web pages as dictionary-compressed WARC files.

Tasks stream the files to a folder that must be accessible through ``pyarrow.fs`` from every executor. Each task attempt
uses unique file names, and only files listed in the Spark-committed ``manifest`` table belong to the archive, so failed
or retried tasks cannot lose or duplicate records.
"""

from __future__ import annotations

import hashlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote, urlsplit
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import limit_batch_bytes
from tillhouse.llm.documents import null_safe_join, materialize_for_join
from tillhouse.llm.expressions import uniform_hash
from tillhouse.llm.warc_format import (
    Record,
    create_compressor,
    build_dictionary_frame,
    read_records,
    train_dictionary,
)
from tillhouse.sources.folders import Scratch

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BATCH_BYTES = 4 << 20
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive settings. The dictionary is trained on up to ``sample_records`` pages truncated to ``sample_bytes``."""

    min_revisit_bytes: int = 1000
    file_bytes: int = 1 << 30
    level: int = 6
    dictionary_bytes: int = 112_640
    sample_records: int = 2000
    sample_bytes: int = 8192


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    options: ArchiveConfig = ArchiveConfig(),
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is the response and the
    rest are revisit records. Pages are only shuffled if the list of duplicate payloads is too large to broadcast.

    Null html becomes an empty payload, and long html is not truncated. A null or empty url becomes ``about:blank``, and
    invalid URI characters are percent-encoded. A null id sorts lowest and is omitted from the record. Every row gets a
    record, including duplicates; rows that tie for the highest id are all responses. Other columns are ignored.
    No dictionary is used if there are too few pages to train one, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        payload.alias("text"),
        F.sha1(payload).alias("digest"),
    )
    originals_df = (
        payloads_df.where(F.length("text") >= options.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("holders"),
        )
        .where("holders > 1")
        .drop("holders")
    )
    joined_df = null_safe_join(
        payloads_df,
        materialize_for_join(originals_df, Scratch(spark, "revisits")),
        ["digest"],
        "left",
    )
    dictionary = _train_page_dictionary(payloads_df, date, options)
    write_partition = partial(
        _write_files, folder=folder, date=date, dictionary=dictionary, options=options
    )
    joined_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records with their ``file``, ``offset`` and ``length``. Revisit records have an empty payload.

    A truncated file or a payload digest mismatch fails the job.
    """
    manifest_df = _read_manifest(spark, folder)
    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return files_df.mapInArrow(
        partial(_read_files, folder=folder), from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Copy ``columns`` to each revisit from its response, and add ``refers_to``: that response's page id, or null."""
    responses = (
        records.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.first(F.struct("page_id", *columns)).alias("response"))
    )
    revisits = null_safe_join(
        records.where("record_type = 'revisit'"),
        responses,
        ["refers_to_record"],
        "left",
    )
    response_cols = {name: F.col("response")[name] for name in columns} | {
        "refers_to": F.col("response.page_id")
    }
    non_revisits = records.where("record_type != 'revisit'")
    return non_revisits.unionByName(
        revisits.withColumns(response_cols).drop("response"), allowMissingColumns=True
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )


def _train_page_dictionary(
    payloads_df: DataFrame, date: str, options: ArchiveConfig
) -> bytes:
    sample_hash = uniform_hash("page_id", "url")
    sample_df = (
        payloads_df.where(sample_hash * payloads_df.count() < options.sample_records)
        .withColumn("text", F.substring("text", 1, options.sample_bytes))
        .orderBy(sample_hash, "digest")
        .limit(options.sample_records)
    )
    records = [
        _build_record(page, date).to_bytes() for page in sample_df.toArrow().to_pylist()
    ]
    return train_dictionary(records, options.dictionary_bytes)


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _derive_record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    name = f"{_encode_uri(page['url'])} {page['page_id']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _build_record(page: dict, date: str) -> Record:
    original = page.get("original")
    digest = page["digest"]
    header = _HTTP_HEADER.format(len(page["text"])).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _derive_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = str(page["page_id"])
    if original is None or original["page_id"] == page["page_id"]:
        return Record(fields, header + page["text"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _derive_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return Record(fields | revisit_fields, header)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return (
        FileSystem.from_uri(quote(folder, safe="/:@"))
        if urlsplit(folder).scheme
        else (LocalFileSystem(), folder)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    dictionary: bytes,
    options: ArchiveConfig,
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    compressor = create_compressor(dictionary, options.level)
    pages = (
        page
        for batch in limit_batch_bytes(batches, _READ_BATCH_BYTES)
        for page in batch.to_pylist()
    )
    frames = (
        compressor.compress(_build_record(page, date).to_bytes()) for page in pages
    )
    for first_frame in frames:
        file_name = f"{uuid4().hex}.warc.zst"
        record_count = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            bytes_written = stream.write(build_dictionary_frame(dictionary))
            for frame in chain([first_frame], frames):
                bytes_written, record_count = (
                    bytes_written + stream.write(frame),
                    record_count + 1,
                )
                if bytes_written >= options.file_bytes:
                    break
        yield pa.record_batch(
            [[file_name], [record_count], [bytes_written]], schema=_MANIFEST_SCHEMA
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, buffered_bytes, record_count = [], 0, 0
        with fs.open_input_file(f"{path}/{entry['file']}") as stream:
            for offset, length, record in read_records(stream):
                rows.append(
                    {"file": entry["file"], "offset": offset, "length": length}
                    | _record_to_row(record)
                )
                buffered_bytes, record_count = (
                    buffered_bytes + length + len(record.block),
                    record_count + 1,
                )
                if buffered_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} holds {record_count} of {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(record: Record) -> dict:
    fields, payload = record.fields, record.payload
    digest = b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    if fields["warc-type"] == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "payload_digest": digest.hex(),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
    }
