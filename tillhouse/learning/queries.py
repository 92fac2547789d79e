"""Named ML jobs. ``source`` is a folder of feeds or a warehouse; models and metrics are written to ``output``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import REPORTING_DAY
from tillhouse.learning import cancellations, clusters, discounts, forecast
from tillhouse.models.calendar import Calendar, dim_date
from tillhouse.models.star import open_models
from tillhouse.sources.folders import Scratch
from tillhouse.sources.warehouse import Warehouse


def customer_behaviour_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Assign customers to three clusters by recency, frequency and monetary value, and save the fitted model."""
    orders = open_models(spark, source).staged("orders")
    features = Scratch(spark, "clusters").keep(
        clusters.build_customer_features(orders, as_of)
    )
    model = clusters.ClusteringModel.fit(features)
    Warehouse(spark, output).table("models/customer_clusters").replace(
        model.to_frame(spark)
    )
    return features.withColumn("cluster_no", model.nearest())


def discount_volume_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the additional units sold per percentage point of discount for each category."""
    models = open_models(spark, source)
    return discounts.regress_quantity_on_discount(
        models.staged("order_items"), models.open_versions("products")
    )


def order_cancellation_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    holdout_start_date: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on orders before ``holdout_start_date``, score the rest, and save the model and its holdout metrics."""
    warehouse = Warehouse(spark, output)
    features = Scratch(spark, "orders").keep(
        cancellations.build_order_features(open_models(spark, source).staged("orders"))
    )
    is_holdout = F.to_date("ordered_at") >= holdout_start_date
    cancellations.save_model(
        cancellations.train_model(features.filter(~is_holdout)), warehouse
    )
    # Score with the reloaded model: a freshly fitted one references its session, which is not always serialisable.
    predictions = cancellations.score(
        cancellations.load_model(warehouse), features.filter(is_holdout)
    )
    warehouse.audit("cancellation_model").replace(cancellations.quality(predictions))
    return predictions


def store_orders_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    start_date: date = date(2024, 1, 1),
    training_end_date: date = date(2025, 9, 30),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Forecast daily orders per store after the training period, and save the forecast and its error metrics."""
    models = open_models(spark, source)
    warehouse = Warehouse(spark, output)
    daily_orders = Scratch(spark, "forecast").keep(
        forecast.count_daily_orders(models.staged("orders"), models.staged("stores"))
    )
    forecast_df = forecast.forecast_orders(
        daily_orders, dim_date(spark, Calendar(start_date, end_date)), training_end_date
    )
    saved_forecast = warehouse.mart("store_orders_forecast").replace(forecast_df).read()
    warehouse.audit("forecast_errors").replace(forecast.forecast_errors(saved_forecast))
    return saved_forecast
