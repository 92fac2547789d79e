"""WARC 1.1 records in Zstandard files, following the IIPC specification.

A file starts with a skippable frame containing the dictionary. Each record is a separate frame, which allows random
access by offset, while the shared dictionary still compresses boilerplate that is common across pages.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record in uncompressed WARC format."""
        lines = [
            "WARC/1.1",
            *map(": ".join, self.fields.items()),
            f"Content-Length: {len(self.block)}",
        ]
        return b"".join(
            ["\r\n".join(lines).encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header."""
        return self.block.partition(_BLANK_LINE)[2]


def parse_record(data: bytes) -> Record:
    """Parse exactly one complete record, lowercasing its field names. Raise ``ValueError`` for any other input."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    return Record(fields, body[:length])


def train_dictionary(records: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most a tenth of the records' size. Return empty bytes if there is too little data."""
    size = min(max_bytes, sum(map(len, records)) // 10)
    if len(records) < 8 or size < 1024:
        return b""
    return zstandard.train_dictionary(
        size, records, k=256, d=8, split_point=1.0
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of a file."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(_SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id."""
    return zstandard.ZstdCompressor(
        level=level, dict_data=_load_dictionary(dictionary), write_checksum=True
    )


def read_header(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor using the file's dictionary, if any, and leave the stream at the first record."""
    header = stream.read(8)
    magic, size = struct.unpack(_SKIPPABLE_HEADER, header.ljust(8, b"\0"))
    if magic != DICTIONARY_MAGIC:
        stream.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = stream.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(dict_data=_load_dictionary(dictionary))


def read_records(
    stream: BinaryIO, offset: int | None = None
) -> Iterator[tuple[int, int, Record]]:
    """Yield (frame offset, frame length, record) tuples, starting at ``offset`` if given. Raise on a corrupt file."""
    decompressor = read_header(stream)
    start = stream.tell() if offset is None else stream.seek(offset)
    frame_decoder = decompressor.decompressobj()
    chunks = []
    while data := stream.read(_READ_BYTES):
        while data:
            chunks.append(frame_decoder.decompress(data))
            data = frame_decoder.unused_data
            if frame_decoder.eof:
                end = stream.tell() - len(data)
                yield start, end - start, parse_record(b"".join(chunks))
                start = end
                frame_decoder = decompressor.decompressobj()
                chunks = []
    if chunks:
        raise ValueError(f"the archive breaks off in the record at {start}")


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
