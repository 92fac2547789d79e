"""The five published reports, built only from the stored star schema.

Fact tables reference the current dimension versions, so surrogate keys can replace the ids in the report definitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.operators.merge import union_all
from tillhouse.reports import customers, products, revenue

Marts = Mapping[str, DataFrame]


def revenue_by_store(marts: Marts) -> DataFrame:
    """Return net revenue per store name and city, highest first."""
    return revenue.by_store(*_alias_surrogate_keys_as_ids(marts, "dim_store", "store"))


def customer_segments(marts: Marts) -> DataFrame:
    """Return order count, net revenue and average order value per segment, highest revenue first."""
    fct_sales, dim_customer = _alias_surrogate_keys_as_ids(
        marts, "dim_customer", "customer"
    )
    order_sales = fct_sales.groupBy("order_id", "customer_id").agg(
        F.sum("net_revenue").alias("net_revenue")
    )
    return customers.revenue_by_segment(order_sales, dim_customer)


def top_products(marts: Marts, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by net revenue."""
    return products.top_sellers(
        *_alias_surrogate_keys_as_ids(marts, "dim_product", "product"), count
    )


def payment_method_split(marts: Marts) -> DataFrame:
    """Return the count and total amount of payments per method, excluding refunds, highest amount first."""
    return (
        marts["fct_payments"]
        .filter("NOT is_refund")
        .groupBy("payment_method_sk")
        .agg(
            F.count("*").alias("transactions"),
            total("amount_paid").alias("total_amount"),
        )
        .join(marts["dim_payment_method"], "payment_method_sk")
        .select("method_name", "transactions", "total_amount")
        .orderBy(F.desc("total_amount"), "method_name")
    )


def flagged_summary(marts: Marts) -> DataFrame:
    """Return the count and total amount of quarantined payments per reason, under the build's refund rule."""
    measures = (
        F.count("*").alias("records"),
        total("amount_paid").alias("total_amount"),
    )
    return marts["flagged_payments"].groupBy("flag_reason").agg(*measures)


# Maps each report's columns to the common report pack schema.
_REPORT_COLUMN_MAPPINGS = {
    revenue_by_store: {
        "store_name": "label",
        "city": "detail",
        "total_revenue": "amount",
    },
    customer_segments: {
        "segment": "label",
        "total_orders": "volume",
        "total_revenue": "amount",
    },
    payment_method_split: {
        "method_name": "label",
        "transactions": "volume",
        "total_amount": "amount",
    },
    flagged_summary: {
        "flag_reason": "label",
        "records": "volume",
        "total_amount": "amount",
    },
    top_products: {
        "product_name": "label",
        "category": "detail",
        "units_sold": "volume",
        "total_revenue": "amount",
    },
}


def report_pack(marts: Marts) -> DataFrame:
    """Union all five reports into one schema, with ``position`` ranking each report's rows by descending ``amount``."""
    reports = (
        report(marts)
        .withColumnsRenamed(column_mapping)
        .withColumn("report", F.lit(report.__name__))
        for report, column_mapping in _REPORT_COLUMN_MAPPINGS.items()
    )
    rank_window = Window.partitionBy("report").orderBy(
        F.desc("amount"), *map(F.asc_nulls_last, ("label", "detail"))
    )
    ranked = union_all(reports, fill_missing=True).withColumn(
        "position", F.row_number().over(rank_window)
    )
    return ranked.select(
        "report", "position", "label", "detail", "volume", "amount", "avg_order_value"
    )


def _alias_surrogate_keys_as_ids(
    marts: Marts, dimension: str, entity: str
) -> list[DataFrame]:
    return [
        marts[name].withColumn(f"{entity}_id", F.col(f"{entity}_sk"))
        for name in ("fct_sales", dimension)
    ]
