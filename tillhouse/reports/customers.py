"""Customer reports: segmentation, retention, city changes and account linking."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.masking import normalize_email
from tillhouse.functions.measures import safe_divide, total, sum_or_zero
from tillhouse.functions.times import period_start
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import semi_join, join_as_of, join_current, lookup
from tillhouse.sources.folders import Scratch

HIGH_VALUE_THRESHOLD = Decimal("100000.00")
MAX_IDLE_DAYS = 180


def revenue_by_segment(
    order_sales: DataFrame, current_customers: DataFrame
) -> DataFrame:
    """Return order count, net revenue and average order value per current segment, highest revenue first."""
    return (
        order_sales.groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.sum("net_revenue").alias("revenue"))
        .join(current_customers, "customer_id")
        .groupBy("segment")
        .agg(
            F.sum("orders").alias("total_orders"),
            total("revenue").alias("total_revenue"),
        )
        .withColumn("avg_order_value", safe_divide("total_revenue", "total_orders"))
        .orderBy(F.desc("total_revenue"), "segment")
    )


def cohort_retention(order_sales: DataFrame) -> DataFrame:
    """Return monthly retention and cumulative revenue per customer for each first-purchase cohort.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month, even for
    high-volume accounts.
    """
    cohort_window = Window.partitionBy("cohort_month")
    return (
        order_sales.dropna(subset=["customer_id", "ordered_at"])
        .groupBy("customer_id", period_start("ordered_at", "month").alias("month"))
        .agg(sum_or_zero("net_revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            "revenue",
            safe_divide(
                F.sum("revenue").over(cohort_window.orderBy("months_since")),
                "cohort_size",
            ).alias("value_per_customer"),
        )
    )


def value_bands(
    sales: DataFrame,
    current_customers: DataFrame,
    as_of: date,
    high_value_threshold: Decimal = HIGH_VALUE_THRESHOLD,
    max_idle_days: int = MAX_IDLE_DAYS,
) -> DataFrame:
    """Classify customers with a purchase by ``as_of``: 'at_risk' if idle too long, else 'high_value' or 'regular'."""
    sale_date = F.to_date("sale_time")
    band = (
        F.when(F.col("idle_days") > max_idle_days, "at_risk")
        .when(F.col("revenue") >= high_value_threshold, "high_value")
        .otherwise("regular")
    )
    return (
        sales.filter(sale_date <= as_of)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            sum_or_zero("net_revenue").alias("revenue"),
            F.max(sale_date).alias("last_sale_on"),
        )
        .join(current_customers, "customer_id", "left_semi")
        .withColumn("idle_days", F.datediff(F.lit(as_of), "last_sale_on"))
        .withColumn("band", band)
    )


def deleted_account_sales(sales: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Aggregate sales by customer and product for accounts currently marked as deleted."""
    return (
        semi_join(sales, current_customers.filter("is_deleted"), "customer_id")
        .groupBy("customer_id", "product_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            total("net_revenue").alias("revenue"),
            F.max("sale_time").alias("last_sale_at"),
        )
    )


def city_moves(history: DataFrame) -> DataFrame:
    """Count city changes between consecutive customer versions, by origin and destination."""
    previous_city = F.lag("city").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    return (
        history.withColumns({"from_city": previous_city, "to_city": F.col("city")})
        .filter("from_city != to_city")
        .groupBy("from_city", "to_city")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("valid_from").alias("first_move_at"),
            F.max("valid_from").alias("last_move_at"),
        )
    )


def city_at_purchase(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return each order with the customer's city at order time and their current city."""
    versions = dim_customer.select(
        "customer_id", F.col("city").alias("city_at_purchase"), "valid_from", "valid_to"
    )
    joined = join_as_of(
        orders.select("order_id", "customer_id", "ordered_at"),
        versions,
        "customer_id",
        "ordered_at",
    )
    return join_current(joined, dim_customer, "customer_id", "city").select(
        "order_id",
        "customer_id",
        "ordered_at",
        F.isnotnull("valid_from").alias("has_version"),
        "city_at_purchase",
        F.col("city").alias("current_city"),
        (F.col("city_at_purchase") != F.col("city")).alias("has_moved"),
    )


def linked_accounts(raw_customers: DataFrame) -> DataFrame:
    """Link accounts transitively by email or phone, and return each with its group's lowest id and size.

    Requires raw records because staging does not expose the phone number. Contact data is hashed immediately and never
    returned. Accounts sharing a contact each get an edge to the lowest id among them, rather than pairwise edges.
    """
    # Emails contain '@' and phone numbers only digits, so the two contact types cannot collide.
    email = F.when(F.col("email").contains("@"), normalize_email("email"))
    phone = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    accounts = Scratch(raw_customers.sparkSession, "accounts").keep(
        raw_customers.select(
            "id", F.array(F.sha2(email, 256), F.sha2(phone, 256)).alias("contacts")
        )
    )
    contacts = accounts.select(
        F.col("id").alias("a"), F.explode("contacts").alias("contact")
    ).dropna()
    shared = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    non_root_members = connected_components(
        lookup(contacts, shared, "contact", "inner")
    ).toDF("id", "group_id")
    sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = lookup(non_root_members, sizes, "group_id").unionByName(
        sizes.withColumn("id", F.col("group_id"))
    )
    return accounts.join(members, "id", "left").select(
        F.col("id").alias("customer_id"),
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
