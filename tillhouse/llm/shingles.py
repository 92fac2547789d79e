"""Convert documents to sets of word shingles and reduce each set to the shingles it shares with other sets.

Most shingles in a corpus occur once and cannot be in any intersection. Identifying them is the only step that shuffles
every shingle, so they are packed into six bytes each. The reduced sets are small enough to compare exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import (
    build_binary_array,
    limit_batch_bytes,
    find_equal_runs,
    concat_bytes,
    build_list_array,
    run_start_mask,
)
from tillhouse.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    get_shuffle_partitions,
    text_or_empty,
)

# A token is a shingle hash prefixed with its frequency class, so tokens sort from rare to common.
HASH_BITS = 47
COMMON_CLASS = 40

_POSTING_BYTES, _TOKEN_BYTES = 6, 7
_POSTINGS_PER_BUCKET = 1_500_000
_BATCH_BYTES = 3 << 20
_COMMON_IN_BATCH_THRESHOLD = 16
# Each packed row ("parcel") holds values for one bucket, grouped by set. A bitmap flags the start of each set.
_PACKED_POSTINGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "set_keys": pa.binary(),
        "opens_set": pa.binary(),
        "numbers": pa.binary(),
    }
)


def compute_set_digests(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's identity columns, ``n_shingles`` and set digest, split into ``set_key`` and ``set_check``."""
    schema = (
        "doc_key long, text_crc long, n_shingles long, set_key long, set_check long"
    )
    return docs.select(*identity_columns(), text_or_empty()).mapInArrow(
        partial(_digest_batches, width=width), schema
    )


def find_shared_tokens(docs: DataFrame, width: int, num_postings: int) -> DataFrame:
    """Return the sorted ``tokens`` of shared shingles per ``set_key``. ``num_postings`` is the total size of all sets.

    Shingles are hash-partitioned into buckets of bounded size, and the shared ones are then repartitioned by set.
    Duplicate sets count once. A shingle that is common within a batch is known to be shared, so only one of its
    postings in that batch goes to its hash bucket and the rest are spread across all buckets. If it was also common in
    the previous batch, all are spread, so corpus-wide duplicates or boilerplate send a bucket one posting per task.
    """
    buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        -(-num_postings // _POSTINGS_PER_BUCKET),
    )
    return (
        docs.select(text_or_empty())
        .mapInArrow(
            partial(_build_postings, width=width, buckets=buckets),
            from_arrow_schema(_PACKED_POSTINGS_SCHEMA),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda parcels: _find_shared_in_bucket(parcels, buckets),
            from_arrow_schema(_PACKED_POSTINGS_SCHEMA),
        )
        .groupBy("bucket")
        .applyInArrow(_group_tokens_by_set, "set_key long, tokens array<long>")
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Fewer than ``width`` words form a single shingle.

    Text is split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]

    # Zero padding stops shingles from crossing text boundaries and completes the single shingle of a short text.
    padded = np.zeros(len(text_indices) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(text_indices)) + width * text_indices] = word_hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ (hashes >> 29)) * np.uint64(0x9E3779B97F4A7C15) + padded[
            offset : offset + len(hashes)
        ]

    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(word_counts + width) - (word_counts + width)
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (np.sort(hashes[start:end]) for start, end in zip(starts, ends))
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def _hash_sets(shingle_sets: list[np.ndarray]) -> np.ndarray:
    digests = b"".join(
        blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _digest_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], width)
        keys, checksums = _hash_sets(shingle_sets)
        columns = {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_key": keys,
            "set_check": checksums,
        }
        yield pa.record_batch(
            {name: batch[name] for name in IDENTITY_COLUMNS} | columns
        )


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one packed row per batch and bucket. A posting is a shingle's high bits plus a trailing 'common' flag."""
    prev_keys = np.empty(0, np.int64)
    prev_common = np.empty(0, np.uint64)
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], width)
        keys, unique_indices = np.unique(_hash_sets(shingle_sets)[0], return_index=True)
        is_new, prev_keys = ~np.isin(keys, prev_keys), keys
        if not is_new.any():
            continue
        shingles = np.concatenate([shingle_sets[i] for i in unique_indices[is_new]])
        set_keys = np.repeat(
            keys[is_new], [len(shingle_sets[i]) for i in unique_indices[is_new]]
        )

        shingle_order = np.argsort(shingles)
        starts, counts = find_equal_runs(shingles[shingle_order])
        is_common = np.empty(len(shingles), bool)
        is_common[shingle_order] = np.repeat(
            counts >= _COMMON_IN_BATCH_THRESHOLD, counts
        )
        representatives = shingle_order[starts[counts >= _COMMON_IN_BATCH_THRESHOLD]]
        route_by_set = is_common.copy()
        route_by_set[representatives], prev_common = (
            np.isin(shingles[representatives], prev_common),
            shingles[representatives],
        )
        bucket_ids = (
            np.where(route_by_set, set_keys.view(np.uint64), shingles) % buckets
        )
        yield _pack_postings(
            bucket_ids,
            set_keys,
            (shingles >> (64 - HASH_BITS) << 1) | is_common,
            _POSTING_BYTES,
        )


def _find_shared_in_bucket(parcels: pa.Table, buckets: int) -> pa.Table:
    postings, set_keys = _unpack_postings(parcels, _POSTING_BYTES)
    order = np.argsort(postings)
    postings = postings[order]
    is_first = run_start_mask(postings >> 1)
    is_repeated = ~(is_first & np.roll(is_first, -1)) | (postings & 1 == 1)
    postings = postings[is_repeated]
    set_keys = set_keys[order[is_repeated]]

    order = np.lexsort((set_keys, postings >> 1))
    shingles = postings[order] >> 1
    is_common = postings[order] & 1
    set_keys = set_keys[order]
    is_new_pair = run_start_mask(shingles, set_keys)
    group_ids = np.cumsum(run_start_mask(shingles)) - 1
    set_counts = np.bincount(group_ids, weights=is_new_pair)
    freq_classes = np.where(
        np.bincount(group_ids, weights=is_common), COMMON_CLASS, np.log2(set_counts)
    ).astype(np.int64)[group_ids]

    shared_indices = np.flatnonzero(is_new_pair & (freq_classes > 0))
    set_order = shared_indices[np.argsort(set_keys[shared_indices], kind="stable")]
    tokens = (freq_classes << HASH_BITS | shingles)[set_order]
    set_keys = set_keys[set_order]
    return pa.Table.from_batches(
        [_pack_postings(set_keys % buckets, set_keys, tokens, _TOKEN_BYTES)]
    )


def _group_tokens_by_set(parcels: pa.Table) -> pa.Table:
    tokens, set_keys = _unpack_postings(parcels, _TOKEN_BYTES)
    order = np.lexsort((tokens, set_keys))
    order = order[run_start_mask(set_keys[order], tokens[order])]
    starts, _ = find_equal_runs(set_keys[order])
    return pa.table(
        {
            "set_key": set_keys[order[starts]],
            "tokens": build_list_array(starts, tokens[order]),
        }
    )


def _pack_postings(
    buckets: np.ndarray, set_keys: np.ndarray, values: np.ndarray, byte_width: int
) -> pa.RecordBatch:
    """Pack the lowest ``byte_width`` bytes of each value into one row per bucket. Values must be grouped by set.

    A large corpus has more buckets than a batch has values, so this must stay vectorized, with no per-row Python work.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    set_keys = set_keys[order]
    value_bytes = (
        values[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width]
    )
    is_set_start = run_start_mask(buckets, set_keys)
    starts, counts = find_equal_runs(buckets)
    valid_bits = _valid_bit_mask(counts)
    bitmap = np.zeros_like(valid_bits)
    bitmap[valid_bits] = is_set_start
    columns = [
        pa.array(buckets[starts], pa.int32()),
        build_binary_array(
            np.add.reduceat(is_set_start, starts) * set_keys.itemsize,
            set_keys[is_set_start],
        ),
        build_binary_array((counts + 7) // 8, np.packbits(bitmap)),
        build_binary_array(counts * byte_width, value_bytes),
    ]
    return pa.record_batch(columns, schema=_PACKED_POSTINGS_SCHEMA)


def _unpack_postings(
    parcels: pa.Table, byte_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked values and the set key of each value."""
    keys, bitmap, value_bytes = (
        concat_bytes(parcels[name]) for name in ("set_keys", "opens_set", "numbers")
    )
    is_set_start = np.unpackbits(bitmap)[
        _valid_bit_mask(pc.binary_length(parcels["numbers"]).to_numpy() // byte_width)
    ]
    values = np.zeros((len(is_set_start), 8), np.uint8)
    values[:, :byte_width] = value_bytes.reshape(-1, byte_width)
    return (
        values.view("<i8").ravel(),
        keys.view(np.int64)[np.cumsum(is_set_start, dtype=np.int32) - 1],
    )


def _valid_bit_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding bits when bitmaps of ``counts`` bits are each padded to a byte boundary."""
    return np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([counts, -counts % 8]).ravel(),
    )
