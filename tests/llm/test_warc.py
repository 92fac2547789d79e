import io
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from tests.llm.support import generate_text, with_conflicting_columns
from tillhouse.llm.warc import (
    ArchiveConfig,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tillhouse.llm.warc_format import (
    Record,
    create_compressor,
    parse_record,
    read_records,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def pages(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )
    return spark.createDataFrame(with_conflicting_columns(table))


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    rows = [
        (
            n,
            f"https://example.org/{n}",
            f"<nav>{generate_text(0, 120)}</nav><p>{generate_text(n, 30)}</p>",
        )
        for n in range(1, 301)
    ]
    archive_dir = tmp_path_factory.mktemp("web site")
    warc_date = datetime(2026, 2, 1, tzinfo=UTC)
    manifest_df = write_archives(
        pages(spark, rows).coalesce(2),
        f"file://{archive_dir}",
        warc_date,
        ArchiveConfig(file_bytes=25_000),
    )
    return (
        rows,
        archive_dir,
        manifest_df.collect(),
        read_archives(spark, f"file://{archive_dir}").collect(),
    )


def test_pages_round_trip_through_size_limited_files(site):
    rows, archive_dir, manifest, records = site
    assert (
        sorted(
            (record.page_id, record.url, record.payload.decode()) for record in records
        )
        == rows
    )
    assert len(manifest) > 2 and all(
        (archive_dir / entry.file).stat().st_size == entry.bytes < 26_000
        for entry in manifest
    )


def test_record_decompresses_from_its_frame_and_leading_dictionary_frame(site):
    rows, archive_dir, _, records = site
    record = records[17]
    data = (archive_dir / record.file).read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    frame = data[record.offset : record.offset + record.length]
    decompressed = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frame)
    frame_params = zstandard.get_frame_parameters(frame)
    assert (
        magic == 0x184D2A5D
        and frame_params.dict_id == dictionary.dict_id()
        and frame_params.has_checksum
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2026-02-01T00:00:00Z\r\n" in decompressed
    )
    assert decompressed.endswith(rows[record.page_id - 1][2].encode() + b"\r\n\r\n")
    assert len(frame) < 0.5 * len(zstandard.compress(decompressed))
    assert next(read_records(io.BytesIO(data), record.offset)) == (
        record.offset,
        record.length,
        parse_record(decompressed),
    )


def test_ignores_files_from_failed_attempts(spark, site):
    rows, archive_dir, manifest, _ = site
    (archive_dir / "abandoned.warc.zst").write_bytes(
        (archive_dir / manifest[0].file).read_bytes()
    )
    assert read_archives(spark, str(archive_dir)).count() == len(rows)


def test_corrupt_file_raises():
    # Simulate corruption by truncating a frame and by flipping a checksum bit.
    frame = create_compressor(b"", 3).compress(
        Record({"WARC-Type": "response"}, generate_text(1, 50).encode()).to_bytes()
    )
    with pytest.raises(ValueError, match="breaks off"):
        list(read_records(io.BytesIO(frame + frame[:-3])))
    with pytest.raises(zstandard.ZstdError):
        list(read_records(io.BytesIO(frame[:-1] + bytes([frame[-1] ^ 1]))))


def test_resolves_revisits_and_handles_edge_case_rows(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀"
    rows = [
        (1, "u:1", large_html),
        (7, None, large_html),
        (7, None, large_html),
        (3, "", large_html),
        (None, "u:2", large_html),
    ]
    rows += [
        (4, "u:4", small_html),
        (5, "u:5", small_html),
        (8, "u:é \r\nWARC-Type: x", warc_like_html),
        (9, "u:9", None),
    ]
    rows += [
        (10, "u:10", ""),
        (11, "u:11", generate_text(1, 400_000)),
        (None, None, None),
    ]
    write_archives(pages(spark, rows), str(tmp_path))
    stored_df = read_archives(spark, str(tmp_path))
    records = resolve_revisits(
        stored_df.withColumn("stored", stored_df.payload), "payload"
    ).collect()
    expected = [
        (page_id, html or "", 7 if html == large_html and page_id != 7 else None)
        for page_id, _, html in rows
    ]
    actual = [
        (record.page_id, record.payload.decode(), record.refers_to)
        for record in records
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {
        (record.record_type, len(record.stored))
        for record in records
        if record.refers_to
    } == {("revisit", 0)}
    urls = {record.page_id: record.url for record in records}
    assert (urls[3], urls[7], urls[8]) == (
        "about:blank",
        "about:blank",
        "u:%C3%A9%20%0D%0AWARC-Type:%20x",
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).collect() == []
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path)), "payload").collect() == []
    )
