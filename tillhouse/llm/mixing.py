"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

1. Each source's documents are arranged in a seeded order and split into blocks of equal size.
2. The weights determine each source's target size, capped at what it can supply within the epoch limit.
3. Output blocks ("seats") are allocated by highest quotient. A source's allocation never shrinks as the total grows,
   so the seats added with each shard are that shard's integer quotas, and every shard has the same source proportions.
4. A seeded permutation of each source's blocks determines which are sampled. No block is repeated until all have been
   sampled once.

Only tables with a few rows per source and shard are processed in a single task. Skewed sources are partitioned like
any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import struct_of
from tillhouse.llm.documents import (
    null_safe_join,
    materialize_for_join,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tillhouse.llm.expressions import (
    integer_divide,
    total,
    uniform_hash,
    with_computed_columns,
    words,
)
from tillhouse.llm.ordering import compute_running_totals
from tillhouse.sources.folders import Scratch

# A prime stride that does not divide the block count visits each block once. No count is divisible by all four.
_STRIDES = (611_953, 746_773, 882_377, 1_020_379)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. ``budget`` is the output size as a multiple of the total input word count."""

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 128
    shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or min(self.max_epochs, self.block_words, self.shards) < 1:
            raise ValueError(f"not a possible mix: {self}")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(cycle))[source_index % len(cycle)])
    )


def sample_blocks(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Annotate each document with its sampled segments, given (``source``, ``weight``) rows.

    ``draws`` lists the segments, each with its ``shard``, source ``block``, ``epoch`` and word range from ``start`` to
    ``end`` (exclusive). ``taken`` is their total length, at most ``max_epochs`` times the document's ``size``.
    ``source_size`` and ``target`` are per-source word counts. Sampled totals miss the target only by block rounding.

    A null source is treated like any other. Sources without a positive weight and null or empty texts are not sampled.
    Long texts span multiple blocks. All rows count, including duplicates and null ids. The result is deterministic for
    a given input and seed regardless of partitioning, except that rows with the same source, id and size may swap
    positions. Tied quotients resolve to the first source by code point. Empty input returns an empty DataFrame.
    """
    sampled_docs = _with_sampled_blocks(docs, weights, config, _STRIDES)
    n_sampled_words = total(
        F.transform("draws", lambda segment: segment.end - segment.start), "long"
    )
    return unpack_row(
        sampled_docs,
        size="weight",
        source_size="group_weight",
        target="target",
        taken=n_sampled_words,
        draws="draws",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sample whole documents, emitting a row each time the block containing its middle word is sampled, if at all.

    Blocks are sampled consecutively from a seeded offset, so rounding only affects the documents at either end of a
    source's sampled range. Edge cases are handled as in ``sample_blocks``.
    """
    midpoint = integer_divide(F.col("weight"), 2)
    midpoint_segments = F.filter(
        "draws", lambda segment: (segment.start <= midpoint) & (midpoint < segment.end)
    )
    return unpack_row(
        _with_sampled_blocks(docs, weights, config, strides=(1,)).select(
            "row", F.explode(midpoint_segments)
        )
    )


def compute_capped_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` based on its ``share`` and ``group_weight``, redistributing any excess over its cap.

    Uses water-filling: sources saturate in order of cap per share. Each source yields a candidate level (words per
    share) assuming that only the preceding sources are saturated, and the highest candidate is the correct level.
    """
    share = F.col("share")
    cap = F.col("group_weight") * config.max_epochs
    global_window = Window.partitionBy()
    preceding_window = Window.orderBy(F.try_divide(cap, share), "group").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = Window.orderBy(F.try_divide(cap, share).desc(), F.desc("group"))
    remaining_budget = F.sum("group_weight").over(global_window) * float(
        config.budget
    ) - F.zeroifnull(F.sum(F.when(share > 0, cap)).over(preceding_window))
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum(share).over(remaining_window))
    )
    return levels.withColumn(
        "target", F.least(cap, share * F.zeroifnull(F.max("level").over(global_window)))
    ).drop("level")


def apportion(votes: DataFrame, n_shards: int) -> DataFrame:
    """Allocate seats to (``group``, ``votes``) rows by the Sainte-Lague method, with total seats equal to total votes.

    Returns the cumulative ``seats`` and per-shard ``quota`` for each group and ``shard``. With n groups, a group's
    allocation is within half a seat of its share of a total that is n/2 smaller or larger. Seats below that range are
    guaranteed, so only about 3n quotients are ranked per shard, regardless of the total seat count.
    """
    global_window = Window.partitionBy()
    shard_totals = (
        votes.withColumns(
            {
                "all_votes": F.sum("votes").over(global_window),
                "slack": F.count("*").over(global_window) / 2,
            }
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .withColumn(
            "house",
            integer_divide(
                F.round("all_votes").cast("long") * (F.col("shard") + 1), n_shards
            ),
        )
    )
    share = F.zeroifnull(F.try_divide("votes", "all_votes"))
    min_seats = F.greatest(
        F.ceil(share * (F.col("house") - F.col("slack"))) - 1, F.lit(0)
    )
    max_seats = F.floor(share * (F.col("house") + F.col("slack"))) + 1
    shard_window = Window.partitionBy("shard")
    quotient_window = shard_window.orderBy(
        (F.col("votes") / (2 * F.col("seat") - 1)).desc(), F.asc_nulls_last("group")
    )
    return (
        shard_totals.withColumn("certain", min_seats)
        .withColumn("open_seats", F.col("house") - F.sum("certain").over(shard_window))
        .withColumn("seat", F.explode(F.sequence(F.col("certain") + 1, max_seats)))
        .withColumn("won", F.row_number().over(quotient_window) <= F.col("open_seats"))
        .groupBy("group", "shard")
        .agg((F.max("certain") + F.count_if("won")).alias("seats"))
        .withColumn(
            "quota",
            F.col("seats")
            - F.lag("seats", 1, 0).over(Window.partitionBy("group").orderBy("shard")),
        )
    )


def _with_sampled_blocks(
    docs: DataFrame, weights: DataFrame, config: MixConfig, strides: Sequence[int]
) -> DataFrame:
    scratch = Scratch(docs.sparkSession, "mix")
    packed_docs = docs.select(
        pack_row(),
        F.col("source").alias("group"),
        uniform_hash(F.lit(config.seed), "doc_id").alias("lot"),
        F.size(words(text_or_empty())).cast("long").alias("weight"),
    )
    docs_with_offsets, source_sizes = compute_running_totals(packed_docs, scratch)

    shares = weights.groupBy(F.col("source").alias("group")).agg(
        F.sum("weight").cast("double").alias("share")
    )
    weighted_sources = null_safe_join(
        source_sizes, shares, ["group"], "left"
    ).withColumn("share", F.greatest("share", F.lit(0.0)))
    n_blocks = integer_divide(
        F.col("group_weight") + config.block_words - 1, config.block_words
    )
    sources = scratch.keep(
        compute_capped_targets(weighted_sources, config).withColumn("blocks", n_blocks)
    )

    target_blocks = F.zeroifnull(F.try_divide("target", "group_weight")) * F.col(
        "blocks"
    )
    quotas = apportion(
        sources.select("group", target_blocks.alias("votes")), config.shards
    )
    shard_bounds = quotas.groupBy("group").agg(
        F.sort_array(F.collect_list("seats")).alias("seats")
    )
    coprime_strides = F.filter(
        F.lit(list(strides)),
        lambda stride: (stride == 1) | (F.col("blocks") % stride != 0),
    )
    source_hash = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "group"), 2)
    stride = F.get(
        coprime_strides, F.try_mod(source_hash, F.size(coprime_strides)).cast("int")
    )
    sampling_plan = null_safe_join(sources, shard_bounds, ["group"]).withColumns(
        {"stride": stride, "first_turn": source_hash}
    )
    return with_computed_columns(
        null_safe_join(
            docs_with_offsets, materialize_for_join(sampling_plan, scratch), ["group"]
        ),
        draws=_sampled_segments(config),
    )


def _sampled_segments(config: MixConfig) -> Column:
    """Return the segments of a document that fall in sampled blocks.

    A block's rank in its source's permutation determines whether it is sampled and which shard it is assigned to.
    """
    doc_start = F.col("offset") - F.col("group_start")
    doc_size = F.col("weight")
    shard_bounds = F.col("seats")

    def build_segment(block: Column, epoch: Column) -> Column:
        rank = epoch * F.col("blocks") + (
            F.col("first_turn") + block * F.col("stride")
        ) % F.col("blocks")
        return struct_of(
            shard=F.size(F.filter(shard_bounds, lambda bound: bound <= rank)),
            block=block,
            epoch=epoch,
            start=F.greatest(block * config.block_words - doc_start, F.lit(0)),
            end=F.least((block + 1) * config.block_words - doc_start, doc_size),
        )

    blocks = F.sequence(
        integer_divide(doc_start, config.block_words),
        integer_divide(doc_start + doc_size - 1, config.block_words),
    )
    epochs = F.filter(F.lit(list(range(config.max_epochs))), lambda _: doc_size > 0)
    segments = F.flatten(
        F.transform(
            epochs,
            lambda epoch: F.transform(
                blocks, lambda block: build_segment(block, epoch)
            ),
        )
    )
    return F.filter(segments, lambda segment: segment.shard < config.shards)
