"""Pre-filter a large table to reduce the shuffle when joining it to a table that is too large to broadcast.

The build side's hashes are inserted into a blocked Bloom filter (Putze, Sanders and Singler, 2007): a hash's high bits
select a 64-bit word, and its low bits select a few positions in that word. The filter is a table with one row per
non-empty word, so it is built by an aggregation and probed by a broadcast join, and its size is bounded for any input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_HASHES = 4


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, hash_col: str, word_bits: int = 21
) -> DataFrame:
    """Keep rows whose 64-bit hash in ``hash_col`` is in ``build_df``, plus a few false positives. Nulls never match.

    ``probe_df`` is not shuffled, and at most ``2 ** word_bits`` pairs of longs are broadcast. The default false
    positive rate is about 1 in 150 for ten million hashes. It rises as the filter fills; there are no false negatives.
    """
    word_index = F.shiftrightunsigned(hash_col, 64 - word_bits)
    mask = reduce(
        Column.bitwiseOR,
        (_bit_mask(F.shiftrightunsigned(hash_col, 6 * i)) for i in range(_NUM_HASHES)),
    )
    bloom_df = build_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) == mask
    )
    return probe_df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
