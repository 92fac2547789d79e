"""Bloom filters that prefilter rows by key without shuffling them, so that exact operations run only on candidates.

The filter is broadcast and never exceeds ``_BLOCKS`` rows of five numbers. It has no false negatives; the false
positive rate is under 1% at 4 million keys and about a third at 25 million. False positives add work but do not affect
results. Rows with equal keys get the same outcome, matching is null-safe, and key types must match on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.operators.merge import first_per_key

_BLOCKS = 1 << 18
# The low bits of a key's hash select a block, and its high bits select one bit in each of the block's words.
_BLOOM_BIT_MASKS = {
    f"_word_{word}": f"shiftleft(1L, CAST(shiftright(_hash, {40 + 6 * word}) & 63 AS INT))"
    for word in range(4)
}


def apply_bloom_filter(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key may be in ``filter_keys``."""
    return split_by_bloom_filter(rows, filter_keys, key)[0]


def split_by_bloom_filter(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``filter_keys`` and definite non-matches. Each scans ``rows`` once."""
    flagged = _with_bloom_match(rows, filter_keys, key)
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return (
        rows.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )


def first_per_key_with_bloom_filter(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate like ``first_per_key``, for wide rows that are cheap to scan three times.

    For rows with a unique key, only the key columns are shuffled, barring false positives.
    """
    possible_duplicates, unique_rows = split_by_bloom_filter(
        rows, find_duplicate_keys(rows, key), key
    )
    return unique_rows.unionByName(first_per_key(possible_duplicates, key, order_by))


def _with_bloom_match(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    def with_hash(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(*key)).withColumn(
            "_block", F.expr(f"pmod(_hash, {_BLOCKS})")
        )

    blocks = (
        with_hash(filter_keys)
        .groupBy("_block")
        .agg(
            *(
                F.expr(f"bit_or({mask}) AS {word}")
                for word, mask in _BLOOM_BIT_MASKS.items()
            )
        )
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _BLOOM_BIT_MASKS.items()
    )
    return (
        with_hash(rows)
        .join(F.broadcast(blocks), "_block", "left")
        .withColumn("_passes", F.expr(f"coalesce({all_bits_set}, false)"))
        .drop("_hash", "_block", *_BLOOM_BIT_MASKS)
    )
