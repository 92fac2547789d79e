"""Dimensions built from source records. Customers and products are SCD Type 2, with one row per version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.keys import pack_key, surrogate_key

_VALIDITY_COLUMNS = ("valid_from", "valid_to", "valid_to IS NULL AS is_current")


def pack_surrogate_key(dimension: DataFrame, key_col: str) -> DataFrame:
    """Convert a dimension's surrogate key to the compact form used when shuffling fact rows."""
    return dimension.withColumn(key_col, pack_key(key_col))


def dim_customer(snapshot: DataFrame) -> DataFrame:
    """Build the customer dimension with a surrogate key per version. Contact data stays masked as in staging."""
    attributes = (
        "customer_name",
        "email_hash",
        "email_domain",
        "phone",
        "segment",
        "city",
        "state",
        "is_deleted",
    )
    keyed_df = snapshot.withColumn(
        "customer_sk", surrogate_key("customer_id", "scd_id")
    )
    return keyed_df.selectExpr(
        "customer_sk", "customer_id", *attributes, *_VALIDITY_COLUMNS
    )


def dim_product(snapshot: DataFrame) -> DataFrame:
    """Build the product dimension with a surrogate key per version, preserving price, cost and category history."""
    attributes = (
        "product_name",
        "category",
        "sub_category",
        "brand",
        "supplier",
        "price",
        "cost",
        "is_deleted",
    )
    keyed_df = snapshot.withColumn("product_sk", surrogate_key("product_id", "scd_id"))
    return keyed_df.selectExpr(
        "product_sk", "product_id", *attributes, *_VALIDITY_COLUMNS
    )


def dim_store(stores: DataFrame) -> DataFrame:
    """Build the current-state store dimension. The key depends only on the id, so attribute changes don't affect it."""
    keyed_df = stores.withColumn("store_sk", surrogate_key("store_id"))
    return keyed_df.selectExpr(
        "store_sk",
        "store_id",
        "store_name",
        "city",
        "state",
        "address",
        "phone",
        "manager_name",
    )


def dim_employee(employees: DataFrame) -> DataFrame:
    """Build the current-state employee dimension, including former employees and omitting email addresses."""
    keyed_df = employees.withColumn("employee_sk", surrogate_key("employee_id"))
    return keyed_df.selectExpr(
        "employee_sk", "employee_id", "employee_name", "role", "store_id", "hire_date"
    )


def dim_payment_method(payments: DataFrame) -> DataFrame:
    """Build a dimension of distinct payment methods, as spelled and including null. The source has no lookup table."""
    methods = payments.selectExpr("payment_method AS method_name").distinct()
    return methods.select(
        surrogate_key("method_name").alias("payment_method_sk"), "method_name"
    )
