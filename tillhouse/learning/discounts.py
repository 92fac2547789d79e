"""Estimate the effect of line-item discounts on quantity sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup


def regress_quantity_on_discount(
    order_items: DataFrame, current_products: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of line-item quantity on discount for each category.

    The slope is in units per percentage point. ``intercept``, ``slope`` and ``r_squared`` are null if the discount is
    constant; ``r_squared`` is also null if the quantity is constant.
    """
    valid_items = order_items.filter("quantity > 0 AND discount_pct IS NOT NULL")
    regression_cols = ("quantity", "discount_pct")
    quantities_vary, discounts_vary = (
        F.min(column) < F.max(column) for column in regression_cols
    )
    return (
        lookup(
            valid_items,
            current_products.select("product_id", "category"),
            "product_id",
            "inner",
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("lines"),
            F.when(discounts_vary, F.regr_intercept(*regression_cols)).alias(
                "intercept"
            ),
            F.when(discounts_vary, F.regr_slope(*regression_cols)).alias("slope"),
            F.when(discounts_vary & quantities_vary, F.regr_r2(*regression_cols)).alias(
                "r_squared"
            ),
        )
    )
