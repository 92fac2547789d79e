"""Helpers for tasks that process text in Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of text plus one row. ``text`` must not be null."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, length in zip(*find_equal_runs(end_offsets // max_bytes)):
            yield batch.slice(start, length)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def build_list_array(start_offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the given start offsets."""
    return pa.ListArray.from_arrays(
        np.append(start_offsets, len(values)).astype(np.int32), values
    )


def build_binary_array(lengths: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting the raw bytes of ``values`` into elements of the given lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def concat_bytes(values: pa.ChunkedArray) -> np.ndarray:
    """Concatenate binary values into a single byte array. The input must not contain nulls."""
    single_list = pa.ListArray.from_arrays([0, len(values)], values.combine_chunks())
    return np.frombuffer(
        pc.binary_join(single_list, pa.scalar(b"", values.type))[0].as_buffer(),
        np.uint8,
    )
