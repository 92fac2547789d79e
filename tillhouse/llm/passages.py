"""Passage deduplication using content-defined chunking.

Chunk boundaries are placed at local minima of a rolling gear hash, so they depend only on nearby bytes: a passage
produces the same chunks at any position, and an insertion changes only the chunks it touches. Chunks are compared by
digest, and a unique chunk rules out every word window that contains it with enough margin. The remaining windows are
compared by a digest of their words, which gives exact passage boundaries.

Splitting at local minima rather than on a hash mask keeps chunks close to their mean size without a minimum size
that would depend on the previous boundary (Bjørner, Blass and Gurevich, 2010).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.functions.arrays import bind_once
from tillhouse.functions.columns import struct_of
from tillhouse.llm.batches import limit_batch_bytes, run_start_mask
from tillhouse.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    text_or_empty,
    unpack_row,
    join_findings,
)
from tillhouse.llm.expressions import WHITESPACE, total, with_computed_columns

# One random value per byte. The hash is (hash << 1) + GEAR_TABLE[byte], so a byte is shifted out after 16 more.
GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
_GEAR_WINDOW = 16
_BATCH_BYTES = 4 << 20
_SEGMENT_SCHEMA = "doc_key long, text_crc long, known_copy boolean, known_repeat boolean, digest long, at int"
_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))
# Two-byte UTF-8 prefixes of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_IS_UNSPACED = np.isin(
    np.arange(1 << 16),
    np.r_[0xE0B8:0xE0C0, 0xE180:0xE182, 0xE19E:0xE1A0, 0xE380:0xEA80],
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings.

    A boundary has the lowest hash within ``radius`` bytes on each side, so chunks average twice that size. A boundary
    is forced after ``max_bytes``.
    """

    radius: int = 20
    max_bytes: int = 256


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the identity columns and UTF-8 byte ranges ``[start, end)`` for each document with repeated passages.

    ``repeated`` covers every window of ``min_words`` words that also occurs elsewhere, in any document. ``copied``
    covers those with an earlier occurrence, ordered by id and then position. ``chunking`` affects only performance.

    Words are separated by ASCII whitespace of any kind and length, and a range includes its trailing whitespace.
    In scripts without spaces, each character starts a word. Windows are compared by 64-bit digest.
    """
    text = text_or_empty().cast("binary").alias("text")
    chunks = docs.select(*identity_columns(), text).mapInArrow(
        partial(
            _segment_batches,
            cut=partial(_extract_chunks, min_words=min_words, chunking=chunking),
        ),
        f"{_SEGMENT_SCHEMA}, start int, end int",
    )
    candidates = with_computed_columns(
        _find_repeated_segments(chunks, "start", "end"),
        ranges=_candidate_window_ranges(F.col("pieces")),
    )
    candidates = candidates.filter(F.size("ranges") > 0).select(
        *IDENTITY_COLUMNS, "ranges"
    )
    windows = (
        join_findings(docs.select("doc_id", "text"), candidates, "inner")
        .select(*IDENTITY_COLUMNS, "ranges", "row.text")
        .withColumn("text", text)
        .mapInArrow(
            partial(
                _segment_batches, cut=partial(_extract_windows, min_words=min_words)
            ),
            f"{_SEGMENT_SCHEMA}, end int",
        )
    )
    copied_windows = F.filter("pieces", lambda window: window.is_copy)
    passages = with_computed_columns(
        _find_repeated_segments(windows, "end"),
        repeated=_covered_ranges(F.col("pieces")),
        copied=_covered_ranges(copied_windows),
    )
    return passages.select(*IDENTITY_COLUMNS, "repeated", "copied")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` from ``text``; add ``repeated_bytes`` and ``removed_bytes``.

    A word is removed only as part of a passage that also occurs earlier, so periodic text keeps its first repetition.
    Null and empty texts are unchanged. An exact duplicate becomes empty unless it is shorter than ``min_words``.
    Long texts are processed in full, and repeats within a document count. Duplicate rows are treated as one document
    and are not deduplicated against each other. Null ids sort last when choosing which occurrence to keep.
    Empty input returns an empty DataFrame.
    """

    def total_bytes(spans_column: str) -> Column:
        return F.zeroifnull(
            total(F.transform(spans_column, lambda span: span.end - span.start), "long")
        )

    def remove_copied_spans(data: Column) -> Column:
        starts = F.array_prepend("copied.end", 0)
        ends = F.array_append("copied.start", F.length(data))
        retained_parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(retained_parts, "")

    return unpack_row(
        join_findings(docs, find_repeated_passages(docs, min_words, chunking)),
        text=F.coalesce(
            bind_once(F.col("row.text").cast("binary"), remove_copied_spans), "row.text"
        ),
        repeated_bytes=total_bytes("repeated"),
        removed_bytes=total_bytes("copied"),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling gear hash at each byte. Each iteration doubles the number of bytes the hash covers."""
    hashes, width = GEAR_TABLE[data], 1
    while width < _GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def find_chunk_boundaries(
    text: bytes, chunking: ChunkingConfig = ChunkingConfig()
) -> np.ndarray:
    """Return the byte offsets of all chunk boundaries, including both ends of the text.

    Each boundary is aligned to the next word start, or to the next character start if no word starts nearby.
    """
    data = np.frombuffer(text, np.uint8)
    radius = chunking.radius
    hashes = gear_hashes(data)
    padding = np.zeros(radius, np.uint16)
    window_min = _sliding_minimum(np.concatenate([padding, hashes, padding]), radius)
    minima = np.flatnonzero(
        (hashes < window_min[: len(data)]) & (hashes <= window_min[radius + 1 :])
    )

    bounds = np.concatenate([[0], minima, [len(data)]])
    oversized = np.flatnonzero(np.diff(bounds) > chunking.max_bytes)
    bounds = np.concatenate(
        [
            bounds,
            *(
                np.arange(bounds[i], bounds[i + 1], chunking.max_bytes)
                for i in oversized
            ),
        ]
    )

    word_starts = np.concatenate([[0], np.flatnonzero(data <= 0x20) + 1, [len(data)]])
    aligned_bounds = word_starts[np.searchsorted(word_starts, bounds)]
    if (exceeds_radius := aligned_bounds - bounds > radius).any():
        character_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        aligned_bounds[exceeds_radius] = character_starts[
            np.searchsorted(character_starts, bounds[exceeds_radius])
        ]
    return np.unique(aligned_bounds)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_word_boundaries(text: bytes) -> np.ndarray:
    """Return the start offset of each word, followed by the text length.

    Whitespace belongs to the preceding word; leading whitespace belongs to the first word.
    """
    data = np.frombuffer(text, np.uint8)
    is_space = _IS_SPACE[data]
    is_word_start = ~is_space
    is_word_start[1:] &= is_space[:-1]
    multibyte_starts = np.flatnonzero(data[:-1] >= 0xE0)
    is_word_start[multibyte_starts] |= _IS_UNSPACED[
        data[multibyte_starts].astype(np.uint16) << 8 | data[multibyte_starts + 1]
    ]
    bounds = np.append(np.flatnonzero(is_word_start), len(data))
    bounds[0] = 0
    return bounds


def _word_windows(text: bytes, min_words: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the whitespace-normalised text and the start and end offsets of each word window in it."""
    normalised = b" ".join(text.split())
    bounds = _find_word_boundaries(normalised)
    ends = bounds[min_words:]
    return (
        normalised,
        bounds[:-min_words],
        ends - _IS_SPACE[np.frombuffer(normalised, np.uint8)[ends - 1]],
    )


def _hash_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = [
        xxh3_64_intdigest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _extract_chunks(
    text: bytes, min_words: int, chunking: ChunkingConfig
) -> dict[str, np.ndarray] | None:
    """Split a text into chunks, or return None if it is shorter than one window.

    ``[start, end)`` is the range of window indices that a chunk's neighbours cannot rule out.
    """
    normalised, window_starts, window_ends = _word_windows(text, min_words)
    if not len(window_starts):
        return None
    bounds = find_chunk_boundaries(normalised, chunking)
    starts, ends = bounds[:-1], bounds[1:]

    # Windows in [first_window, stop_window) contain the chunk and every byte that determines its two boundaries.
    first_window = np.append(
        np.searchsorted(window_ends, ends + chunking.radius, "right"), len(window_ends)
    )
    stop_window = np.searchsorted(
        window_starts, starts - 2 * chunking.radius - _GEAR_WINDOW, "right"
    )

    # Treat a chunk as repeated where its uniqueness would prove nothing: next to a possibly forced boundary, which
    # depends on distant bytes, and before a window that contains no chunk.
    maybe_forced = ends - starts >= chunking.max_bytes - chunking.radius
    return {
        "known_repeat": maybe_forced
        | np.append(False, maybe_forced[:-1])
        | (stop_window < first_window[1:]),
        "digest": _hash_spans(normalised, starts, ends),
        "at": np.arange(len(starts), dtype=np.int32),
        "start": np.append(0, stop_window[:-1]).astype(np.int32),
        "end": first_window[1:].astype(np.int32),
    }


def _extract_windows(
    text: bytes, ranges: list[dict], min_words: int
) -> dict[str, np.ndarray]:
    """Return the windows whose indices fall in ``ranges``, each with its byte range ``[at, end)`` in the text."""
    normalised, starts, ends = _word_windows(text, min_words)
    is_candidate = np.zeros(len(starts), bool)
    for index_range in ranges:
        is_candidate[index_range["start"] : index_range["end"]] = True
    bounds = _find_word_boundaries(text).astype(np.int32)
    return {
        "known_repeat": np.zeros(is_candidate.sum(), bool),
        "digest": _hash_spans(normalised, starts[is_candidate], ends[is_candidate]),
        "at": bounds[:-min_words][is_candidate],
        "end": bounds[min_words:][is_candidate],
    }


def _segment_batches(
    batches: Iterator[pa.RecordBatch], cut: Callable[..., dict | None]
) -> Iterator[pa.RecordBatch]:
    """Split each text into segments (chunks or windows) and flag duplicates within each batch.

    Segments are emitted in text order, which compresses best.
    """
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        parts = [
            cut(**row) for row in batch.drop_columns(list(IDENTITY_COLUMNS)).to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(parts)), [len(part["at"]) if part else 0 for part in parts]
        )
        if not len(row_indices):
            continue
        parts = [part for part in parts if part]
        ids = {name: batch[name].to_numpy()[row_indices] for name in IDENTITY_COLUMNS}
        segments = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

        keys = [segments["digest"], *ids.values(), segments["at"]]
        order = np.lexsort(keys[::-1])
        distinct_indices = order[run_start_mask(*(key[order] for key in keys))]
        is_copy = ~run_start_mask(segments["digest"][distinct_indices])
        known_copy = np.zeros(len(row_indices), bool)
        known_copy[distinct_indices] = is_copy
        segments["known_repeat"][distinct_indices] |= np.roll(is_copy, -1)
        yield pa.record_batch({**ids, "known_copy": known_copy, **segments}).take(
            np.sort(distinct_indices)
        )


def _find_repeated_segments(segments: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's repeated segments into a sorted ``pieces`` array of ``(at, *fields, is_copy)``."""
    # Salt known copies to avoid skew, as they need no further comparison. A hot digest then sends only one row per
    # batch to its task.
    salt = F.when(F.col("known_copy"), F.xxhash64(*IDENTITY_COLUMNS, "at"))
    location = F.struct(*IDENTITY_COLUMNS, "at")
    digest_window = Window.partitionBy("digest", salt).orderBy(*IDENTITY_COLUMNS, "at")
    flagged_df = segments.withColumns(
        {
            "is_copy": F.col("known_copy") | (F.rank().over(digest_window) > 1),
            "has_copy": F.col("known_repeat")
            | (F.lead(location).over(digest_window) != location),
        }
    )
    return (
        flagged_df.filter("is_copy OR has_copy")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(F.struct("at", *fields, "is_copy"))).alias(
                "pieces"
            )
        )
    )


def _candidate_window_ranges(chunks: Column) -> Column:
    """For each run of repeated chunks, of any length, return the window range not ruled out by adjacent chunks."""
    runs = _merge_spans(
        chunks, "start", lambda chunk, next_chunk: next_chunk.at == chunk.at + 1
    )
    return F.filter(runs, lambda run: run.start < run.end)


def _covered_ranges(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into byte ranges."""
    return _merge_spans(
        windows, "at", lambda window, next_window: next_window.at <= window.end
    )


def _merge_spans(
    segments: Column, start_field: str, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge sorted segments into spans, each from its first segment's ``start_field`` to its last segment's ``end``."""

    def merge(spans: Column) -> Column:
        first_segments = F.filter(
            spans,
            lambda span, i: ~should_merge(F.get(spans, i - 1), span).eqNullSafe(True),
        )
        last_segments = F.filter(
            spans,
            lambda span, i: ~should_merge(span, F.get(spans, i + 1)).eqNullSafe(True),
        )
        return F.zip_with(
            first_segments,
            last_segments,
            lambda first, last: struct_of(start=first[start_field], end=last.end),
        )

    return bind_once(segments, merge)
