"""Tests for shared-shingle detection. Steps are chained manually to simulate cluster-scale batch and bucket counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import generate_text
from tillhouse.llm import shingles
from tillhouse.llm.batches import find_equal_runs

WIDTH = 3
FOOTER = generate_text(0, 12)
COPY = generate_text(1, 12)


def build_postings(batches: list[list[str]], buckets: int) -> pa.Table:
    record_batches = (pa.record_batch({"text": texts}) for texts in batches)
    return pa.Table.from_batches(
        shingles._build_postings(record_batches, WIDTH, buckets)
    )


def split_by_bucket(table: pa.Table) -> list[pa.Table]:
    sorted_table = table.sort_by("bucket")
    return [
        sorted_table.slice(*run)
        for run in zip(*find_equal_runs(sorted_table["bucket"].to_numpy()))
    ]


def make_texts_with_footer(first_seed: int, count: int) -> list[str]:
    return [
        f"{generate_text(seed, 5)} own{seed} {FOOTER}"
        for seed in range(first_seed, first_seed + count)
    ]


@pytest.mark.parametrize("buckets", [1, 7, 10_000_000])
def test_each_set_retains_only_shared_shingles(buckets):
    batches = [
        [*make_texts_with_footer(10, 20), COPY],
        [COPY, COPY],
        [*make_texts_with_footer(25, 30), COPY],
        [""],
        make_texts_with_footer(60, 2),
    ]
    batches += [[f"{COPY} more", generate_text(2, 30)], make_texts_with_footer(70, 20)]
    bucket_results = [
        shingles._find_shared_in_bucket(postings, buckets)
        for postings in split_by_bucket(build_postings(batches, buckets))
    ]
    actual = pa.concat_tables(
        map(
            shingles._group_tokens_by_set,
            split_by_bucket(pa.concat_tables(bucket_results)),
        )
    ).to_pydict()

    shingle_sets = shingles.build_shingle_sets(
        pa.array(sorted({text for texts in batches for text in texts})), WIDTH
    )
    hashes_per_set = [
        (full_hashes >> (64 - shingles.HASH_BITS)).tolist()
        for full_hashes in shingle_sets
    ]
    hash_counts = Counter(h for hashes in hashes_per_set for h in hashes)
    shared_hashes = (
        {h for h in hashes if hash_counts[h] > 1} for hashes in hashes_per_set
    )
    expected = {
        key: hashes
        for key, hashes in zip(
            shingles._hash_sets(shingle_sets)[0].tolist(), shared_hashes
        )
        if hashes
    }
    actual_hashes = (
        {token % 2**shingles.HASH_BITS for token in tokens}
        for tokens in actual["tokens"]
    )
    assert dict(zip(actual["set_key"], actual_hashes)) == expected
    assert len(set(np.concatenate(actual["tokens"]))) == sum(
        count > 1 for count in hash_counts.values()
    )


def test_text_or_footer_repeated_across_batches_is_emitted_once_per_bucket():
    buckets = 10_000_000
    postings = build_postings(
        [[*make_texts_with_footer(100 * i, 20), COPY] for i in range(1, 30)], buckets
    )
    rows_per_bucket = Counter(postings["bucket"].to_pylist())
    target_buckets = (
        np.concatenate(shingles.build_shingle_sets(pa.array([FOOTER, COPY]), WIDTH))
        % buckets
    )
    assert {rows_per_bucket[bucket] for bucket in target_buckets.tolist()} == {1}
