"""Approximate reports using mergeable sketches. Each task emits one small sketch per group, regardless of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import elapsed_seconds, period_start

_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def buyer_sketches(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers (about 1% error) per store and month."""
    # Hash the id because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), lg_config_k)
    return (
        orders.dropna(subset=["customer_id", "store_id", "ordered_at"])
        .groupBy("store_id", period_start("ordered_at", "month").alias("month"))
        .agg(F.count("*").alias("orders"), sketch.alias("sketch"))
    )


def buyers(sketches: DataFrame) -> DataFrame:
    """Roll up orders and estimated distinct buyers by month and 'all', per store and chain-wide (null store)."""
    return (
        sketches.withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupingSets([["period", "store_id"], ["period"]], "period", "store_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def delivery_percentiles(orders: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 order-to-delivery time per store, in whole seconds."""
    estimates = F.percentile_approx(
        F.col("seconds").cast("long"), list(_PERCENTILES.values()), int(1 / rank_error)
    )
    return (
        orders.withColumn("seconds", elapsed_seconds("ordered_at", "delivered_at"))
        .filter("store_id IS NOT NULL AND seconds >= 0")
        .groupBy("store_id")
        .agg(F.count("*").alias("deliveries"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(_PERCENTILES)}
        )
        .drop("estimates")
    )


def bestsellers(order_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every product on at least ``min_share`` of a month's order lines, and none below half that share.

    A frequent-items sketch with n counters has an error below 3.5 / n of the line count. It is sized to keep the error
    below a quarter of ``min_share``, and the filter threshold is the midpoint of the two bounds.
    """
    max_products = int(2 / min_share)
    num_counters = int(16 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(max_products), F.lit(num_counters)
    )
    return (
        order_items.dropna(subset=["product_id", "created_at"])
        .groupBy(period_start("created_at", "month").alias("month_start"))
        .agg(F.count("*").alias("month_lines"), top_k.alias("top"))
        .select(
            "month_start",
            F.inline("top").alias("product_id", "estimated_lines"),
            "month_lines",
        )
        .filter(F.col("estimated_lines") >= 0.75 * min_share * F.col("month_lines"))
    )
