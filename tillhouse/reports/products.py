"""Product reports: top sellers, margins, price changes and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.measures import difference, safe_divide, total, sum_or_zero
from tillhouse.functions.times import period_start
from tillhouse.operators.joins import semi_join, join_as_of, lookup
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.sources.folders import Scratch


def top_sellers(
    order_items: DataFrame, current_products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` (product name, category) pairs by net revenue, breaking ties by name, then category."""
    sort_order = [
        F.desc("total_revenue"),
        F.asc_nulls_last("product_name"),
        F.asc_nulls_last("category"),
    ]
    return (
        order_items.groupBy("product_id")
        .agg(F.sum("net_revenue").alias("revenue"), F.sum("quantity").alias("units"))
        .join(current_products, "product_id")
        .groupBy("product_name", "category")
        .agg(
            total("revenue").alias("total_revenue"), F.sum("units").alias("units_sold")
        )
        .orderBy(*sort_order)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*")
    )


def category_margin(order_items: DataFrame, current_products: DataFrame) -> DataFrame:
    """Return each category's margin on units sold at current list prices, and its mean discount rate."""
    revenue = total(F.col("units") * F.col("price"))
    margin = total(F.col("units") * (F.col("price") - F.col("cost")))
    return (
        order_items.groupBy("product_id")
        .agg(
            F.count("quantity").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(F.when(F.isnotnull("quantity"), F.col("discount_pct"))).alias(
                "discount_points"
            ),
        )
        .filter("lines > 0")
        .join(current_products.dropna(subset=["price", "cost"]), "product_id")
        .groupBy("category")
        .agg(
            F.sum("lines").alias("lines"),
            revenue.alias("list_revenue"),
            margin.alias("list_margin"),
            safe_divide(margin, revenue).alias("margin_rate"),
            safe_divide(sum_or_zero("discount_points"), 100 * F.sum("lines")).alias(
                "discount_rate"
            ),
        )
    )


def _join_product_version_at_sale(
    sales: DataFrame, history: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    versions = history.select("product_id", "valid_from", "valid_to", *columns)
    return join_as_of(sales, versions, "product_id", "sale_time").filter(
        "valid_from IS NOT NULL"
    )


def category_revenue_as_of(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Return quarterly revenue by category at sale time, and the amount from products now in another category."""
    current_category = F.first("category").over(
        Window.partitionBy("product_id").orderBy(F.desc("valid_from"))
    )
    is_recategorised = ~F.equal_null("category", "category_today")
    return (
        _join_product_version_at_sale(
            sales, history, "category", current_category.alias("category_today")
        )
        .groupBy(
            period_start("sale_time", "quarter").alias("quarter_start"), "category"
        )
        .agg(
            F.count("*").alias("lines"),
            sum_or_zero("net_revenue").alias("revenue"),
            sum_or_zero(F.when(is_recategorised, F.col("net_revenue"))).alias(
                "recategorised_revenue"
            ),
        )
    )


def realised_margin(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Return each product's net revenue minus its cost at sale time, excluding lines with null revenue or cost."""
    return (
        _join_product_version_at_sale(sales, history, "cost")
        .dropna(subset=["gross_revenue", "net_revenue", "cost"])
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            total("gross_revenue").alias("gross_revenue"),
            total("net_revenue").alias("net_revenue"),
            total(F.col("quantity") * F.col("cost")).alias("cost_of_goods"),
        )
        .withColumn("margin", difference("net_revenue", "cost_of_goods"))
        .withColumn(
            "discount_rate",
            safe_divide(difference("gross_revenue", "net_revenue"), "gross_revenue"),
        )
        .withColumn("is_losing", F.col("margin") < 0)
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Return each version that changed a product's price, cost or category, with the old and new values."""
    tracked_cols = ("price", "cost", "category")
    return (
        history.withColumn("new", F.struct(*tracked_cols))
        .withColumn(
            "old",
            F.lag("new").over(Window.partitionBy("product_id").orderBy("valid_from")),
        )
        .filter("old != new")
        .select(
            "product_id",
            F.col("valid_from").alias("changed_at"),
            *(
                F.col(version)[name].alias(f"{version}_{name}")
                for name in tracked_cols
                for version in ("old", "new")
            ),
        )
        .withColumn(
            "price_change_ratio",
            safe_divide(difference("new_price", "old_price"), "old_price"),
        )
    )


def bought_together(order_items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their lift."""
    scratch = Scratch(order_items.sparkSession, "baskets")
    basket_items = scratch.keep(
        order_items.selectExpr("order_id AS basket", "product_id AS item")
        .dropna()
        .distinct()
    )
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    pairs = frequent_pairs(semi_join(basket_items, frequent_items, "item"), min_baskets)
    pairs = pairs.toDF("product_a", "product_b", "baskets_both")
    for side in "ab":
        pairs = lookup(
            pairs,
            frequent_items.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    expected_baskets = F.col("baskets_a") * safe_divide("baskets_b", total_baskets)
    return pairs.withColumn("lift", safe_divide("baskets_both", expected_baskets))
