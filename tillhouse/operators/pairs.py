"""Exact counts of frequent item pairs, without enumerating every pair in very large baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import first_per_key
from tillhouse.sources.folders import Scratch


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = 64
) -> DataFrame:
    """Return (``item_a``, ``item_b``, ``baskets``) for pairs, a < b, that share at least ``min_baskets`` baskets.

    ``basket_items`` contains distinct (``basket``, ``item``) string rows. Two items that share n baskets still
    co-occur in the smallest of them when each skips its n - 1 largest baskets. So each item's largest baskets above
    ``block_size`` are skipped, candidate pairs are generated from the rest, and the skipped baskets are checked for
    those candidates only. The few very large baskets thus cost one lookup per candidate instead of quadratic work.
    """
    sized = Scratch(basket_items.sparkSession, "pairs").keep(
        _with_basket_size(basket_items)
    )
    is_large = F.col("size") > block_size
    small = sized.filter(~is_large)
    large = sized.filter(is_large)
    skipped = first_per_key(
        large, ["item"], [F.desc("size"), "basket"], min_baskets - 1
    ).select("basket", "item")
    remaining = _with_basket_size(
        large.drop("size").join(skipped, ["basket", "item"], "left_anti")
    )
    return _add_skipped_basket_counts(
        _count_pairs_by_block(small, remaining, block_size), skipped, large, min_baskets
    )


def _with_basket_size(basket_items: DataFrame) -> DataFrame:
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    return lookup(basket_items, sizes, "basket", "inner")


def _count_pairs_by_block(
    small: DataFrame, large: DataFrame, block_size: int
) -> DataFrame:
    """Count co-occurrences as ``met``. Large baskets are hashed into blocks, and each block pair is a unit of work."""
    items = F.collect_list("item").alias("items")
    blocks = (
        large.withColumn("blocks", F.ceil(F.col("size") / block_size))
        .groupBy(
            "basket", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block")
        )
        .agg(items)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    partner_blocks = blocks.selectExpr(
        "basket", "partner AS block", "block AS partner", "items AS others"
    )
    large_block_pairs = blocks.join(
        partner_blocks, ["basket", "block", "partner"]
    ).select("items", "others")
    small_block_pairs = (
        small.groupBy("basket").agg(items).selectExpr("items", "items AS others")
    )
    return (
        large_block_pairs.unionByName(small_block_pairs)
        .select(F.explode("items").alias("item_a"), "others")
        .select("item_a", F.explode("others").alias("item_b"))
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("met"))
    )


def _add_skipped_basket_counts(
    candidates: DataFrame, skipped: DataFrame, large: DataFrame, min_baskets: int
) -> DataFrame:
    """Complete the candidate counts: a basket skipped for one item is counted if it contains the other."""

    def build_lookup_keys(baskets: Column, item_column: str) -> Column:
        return F.transform(
            baskets,
            lambda basket: F.struct(
                basket.alias("basket"), F.col(item_column).alias("item")
            ),
        )

    skipped_by_item = skipped.groupBy("item").agg(F.collect_list("basket"))
    for side in "ab":
        candidates = lookup(
            candidates,
            skipped_by_item.toDF(f"item_{side}", f"sat_out_{side}"),
            f"item_{side}",
        )
    skipped_a = F.coalesce("sat_out_a", F.array())
    skipped_b = F.coalesce("sat_out_b", F.array())
    checks = F.concat(
        build_lookup_keys(skipped_a, "item_b"),
        build_lookup_keys(F.array_except(skipped_b, skipped_a), "item_a"),
    )
    return (
        candidates.withColumn("checks", checks)
        .filter(F.col("met") + F.size("checks") >= min_baskets)
        .select("item_a", "item_b", "met", F.inline_outer("checks"))
        .join(large, ["basket", "item"], "left")
        .groupBy("item_a", "item_b")
        .agg((F.max("met") + F.count("size")).alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
