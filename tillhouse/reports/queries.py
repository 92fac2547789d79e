"""Report entry points. ``source`` is a feed directory or the root of a loaded warehouse.

Given a warehouse, the published reports read the latest build of the marts if it contains the data they need.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import REPORTING_DAY
from tillhouse.models.snapshots import order_history
from tillhouse.models.star import open_models, read_marts
from tillhouse.reports import (
    customers,
    estimates,
    operations,
    payments,
    products,
    published,
    revenue,
    stock,
)
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.folders import Scratch
from tillhouse.sources.warehouse import Warehouse


def revenue_by_store(spark: SparkSession, source: str) -> DataFrame:
    """Return net revenue by store, highest first."""
    if marts := read_marts(Warehouse(spark, source)):
        return published.revenue_by_store(marts)
    models = open_models(spark, source)
    return revenue.by_store(models.order_sales(), models.staged("stores"))


def revenue_wow(spark: SparkSession, source: str) -> DataFrame:
    """Return the week-over-week change in net revenue per store."""
    models = open_models(spark, source)
    return revenue.week_over_week(models.sales(), models.staged("stores"))


def sales_calendar_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up revenue by month, quarter and year, per store and chain-wide, counting each order's discount once."""
    models = open_models(spark, source)
    return revenue.calendar_rollup(models.order_sales(), models.staged("stores"))


def holiday_sales_uplift(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's daily revenue uplift on holidays and weekends relative to weekdays."""
    models = open_models(spark, source)
    return revenue.holiday_uplift(
        models.sales(), models.staged("stores"), models.dimension("dim_date")
    )


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return order count, revenue and average order value by customer segment."""
    if marts := read_marts(Warehouse(spark, source)):
        return published.customer_segments(marts)
    models = open_models(spark, source)
    return customers.revenue_by_segment(
        models.order_sales(), models.open_versions("customers")
    )


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly retention and cumulative revenue per customer for each first-purchase cohort."""
    return customers.cohort_retention(open_models(spark, source).order_sales())


def customer_value_bands(
    spark: SparkSession,
    source: str,
    as_of: date = REPORTING_DAY,
    high_value_threshold: Decimal = customers.HIGH_VALUE_THRESHOLD,
    max_idle_days: int = customers.MAX_IDLE_DAYS,
) -> DataFrame:
    """Classify customers with purchases as high value, regular or at risk."""
    models = open_models(spark, source)
    current_customers = models.open_versions("customers")
    return customers.value_bands(
        models.sales(), current_customers, as_of, high_value_threshold, max_idle_days
    )


def deleted_customer_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by customer and product for deleted accounts."""
    models = open_models(spark, source)
    return customers.deleted_account_sales(
        models.sales(), models.open_versions("customers")
    )


def customer_city_moves(spark: SparkSession, source: str) -> DataFrame:
    """Count customer moves by origin and destination city."""
    return customers.city_moves(open_models(spark, source).history("customers"))


def customer_city_at_purchase(spark: SparkSession, source: str) -> DataFrame:
    """Return each order with the customer's city at order time and their current city."""
    models = open_models(spark, source)
    return customers.city_at_purchase(
        models.staged("orders"), models.dimension("dim_customer")
    )


def customer_account_linking(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that belong to the same person, based on shared emails and phone numbers."""
    return customers.linked_accounts(open_models(spark, source).raw("customers"))


def top_products(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by net revenue."""
    if marts := read_marts(Warehouse(spark, source)):
        return published.top_products(marts, count)
    models = open_models(spark, source)
    return products.top_sellers(
        models.staged("order_items"), models.open_versions("products"), count
    )


def category_margin(spark: SparkSession, source: str) -> DataFrame:
    """Return the list-price margin and mean discount rate per category."""
    models = open_models(spark, source)
    return products.category_margin(
        models.staged("order_items"), models.open_versions("products")
    )


def category_revenue_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return quarterly revenue by product category at sale time."""
    models = open_models(spark, source)
    return products.category_revenue_as_of(models.sales(), models.history("products"))


def product_margin_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's realised margin, flagging products that lose money after discounts."""
    models = open_models(spark, source)
    return products.realised_margin(models.sales(), models.history("products"))


def product_price_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return every change to a product's price, cost or category."""
    return products.price_changes(open_models(spark, source).history("products"))


def basket_product_pairs(
    spark: SparkSession, source: str, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs frequently bought together, for targeting promotions."""
    return products.bought_together(
        open_models(spark, source).staged("order_items"), min_baskets
    )


def stock_sales_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find shipped sales without a matching stock issue, and stock issues without a matching shipped sale."""
    entities = ("orders", "order_items", "inventory_movements")
    return stock.reconcile_with_sales(*map(open_models(spark, source).staged, entities))


def stock_valuation(
    spark: SparkSession, source: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return the FIFO value, at receipt cost, and the age of each store's stock."""
    models = open_models(spark, source)
    return stock.fifo_valuation(
        models.staged("inventory_movements"), models.history("products"), as_of
    )


def payment_method_split(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and total amount of payments by method, excluding refunds and flagged payments."""
    if marts := read_marts(Warehouse(spark, source)):
        return published.payment_method_split(marts)
    return payments.totals_by_method(open_models(spark, source).staged("payments"))


def flagged_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate flagged payments by reason, under both refund rules."""
    return payments.flagged_by_reason(open_models(spark, source).staged("payments"))


def flagged_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Count flagged payments by week to track quarantine growth."""
    return payments.flagged_by_week(open_models(spark, source).staged("payments"))


def order_payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each order's total against its lines and payments."""
    return payments.reconcile_orders(
        *map(open_models(spark, source).staged, ("orders", "order_items", "payments"))
    )


def lifecycle_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's delivery speed and count of orders stuck in 'paid'."""
    models = open_models(spark, source)
    return operations.lifecycle_kpis(models.staged("orders"), models.staged("stores"))


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return counts and mean durations of order status transitions. Reads the change log from the feeds."""
    history = order_history(Feeds(spark, source)).select(
        "order_id", "valid_from", "valid_to", "status"
    )
    return operations.status_transitions(Scratch(spark, "statuses").keep(history))


def store_daily_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders, revenue, payments and stock movements by store and day."""
    entities = ("orders", "order_items", "payments", "inventory_movements", "stores")
    return operations.daily_scorecard(*map(open_models(spark, source).staged, entities))


def employee_sales_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank employees by revenue within each store."""
    models = open_models(spark, source)
    return operations.employee_ranking(
        models.order_sales(), models.staged("stores"), models.staged("employees")
    )


def approx_store_buyers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per store and month, saving the sketches under ``output`` for later merging."""
    sketches = estimates.buyer_sketches(open_models(spark, source).staged("orders"))
    table = Warehouse(spark, output).table(
        "marts/buyer_sketches", key=["store_id", "month"]
    )
    return estimates.buyers(table.replace(sketches).read())


def approx_delivery_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order-to-delivery time per store."""
    return estimates.delivery_percentiles(open_models(spark, source).staged("orders"))


def approx_bestsellers(spark: SparkSession, source: str) -> DataFrame:
    """Return the products on at least 1% of each month's order lines, with estimated counts."""
    return estimates.bestsellers(open_models(spark, source).staged("order_items"))
