"""Top-down forecast of daily orders per store.

A single store's daily counts are too noisy to estimate seasonality. Demand is therefore modelled for the whole chain,
as a trend multiplied by weekday, holiday and month factors, and allocated to stores by their recent share of orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.joins import semi_join

_SEASONAL_FEATURES = ("day_of_week", "is_public_holiday", "month")
# Pseudo-count added to both observed and fitted orders to shrink each seasonal factor toward 1.
_PRIOR_ORDERS = 30
_HALF_LIFE_DAYS = 270


def count_daily_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Count ``orders`` per known store and ``date``. Dates without orders are omitted."""
    counts = orders.groupBy("store_id", F.to_date("ordered_at").alias("date")).agg(
        F.count("*").alias("orders")
    )
    return semi_join(counts, stores, "store_id")


def forecast_orders(
    daily_orders: DataFrame, calendar: DataFrame, training_end_date: date
) -> DataFrame:
    """Train on the ``calendar`` dates through ``training_end_date`` and forecast the remaining dates.

    Only stores present in the training data are forecast. Each row also includes the actual orders and, as a baseline,
    the store's daily mean over the training period.
    """
    age_days = F.datediff(F.lit(training_end_date), "date")
    dates = calendar.select("date", *_SEASONAL_FEATURES).withColumns(
        {
            "age": age_days,
            "is_training": age_days >= 0,
            "weight": F.when(age_days >= 0, F.pow(0.5, age_days / _HALF_LIFE_DAYS)),
        }
    )
    training_df = daily_orders.join(dates.filter("is_training"), "date")

    # Chain demand has one row per date, which bounds the unpartitioned windows and the array attached to each store.
    global_window = Window.partitionBy()
    weighted_demand = F.sum(F.col("weight") * F.col("expected")).over(global_window)
    chain_forecast = (
        _forecast_chain_demand(dates, training_df)
        .withColumn("training_days", F.count_if("is_training").over(global_window))
        .withColumn("per_recent_order", safe_divide("expected", weighted_demand))
        .filter("NOT is_training")
        .agg(F.collect_list(F.struct("date", "training_days", "per_recent_order")))
    )
    return (
        training_df.groupBy("store_id")
        .agg(
            F.sum("orders").alias("all_orders"),
            F.sum(F.col("weight") * F.col("orders")).alias("recent_orders"),
        )
        .withColumn("outlook", chain_forecast.scalar())
        .select("store_id", "all_orders", "recent_orders", F.inline("outlook"))
        .join(daily_orders, ["store_id", "date"], "left")
        .select(
            "store_id",
            F.col("date").alias("forecast_date"),
            F.zeroifnull("orders").alias("actual_orders"),
            safe_divide("all_orders", "training_days").alias("baseline_orders"),
            F.zeroifnull(F.col("recent_orders") * F.col("per_recent_order")).alias(
                "forecast_orders"
            ),
        )
    )


def _forecast_chain_demand(dates: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute chain-wide ``expected`` orders per date. ``seen`` is null after the training period to avoid leakage."""
    global_window = Window.partitionBy()
    is_training = F.col("is_training")
    intercept = F.regr_intercept("seen", "age").over(global_window)
    slope = F.regr_slope("seen", "age").over(global_window)
    trend = F.coalesce(
        intercept + slope * F.col("age"), F.avg("seen").over(global_window)
    )
    demand = (
        dates.join(
            training_df.groupBy("date").agg(F.sum("orders").alias("orders")),
            "date",
            "left",
        )
        .withColumn("seen", F.when(is_training, F.zeroifnull("orders")))
        .withColumn("expected", F.greatest(trend, F.lit(0)))
    )
    for feature in _SEASONAL_FEATURES:
        seasonal_window = Window.partitionBy(feature)
        observed = F.zeroifnull(F.sum("seen").over(seasonal_window))
        fitted = F.zeroifnull(
            F.sum(F.when(is_training, F.col("expected"))).over(seasonal_window)
        )
        demand = demand.withColumn(
            "expected",
            F.col("expected") * (observed + _PRIOR_ORDERS) / (fitted + _PRIOR_ORDERS),
        )
    return demand


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the RMSE and MAE of the forecast and the baseline, per store and overall (null ``store_id``)."""
    metrics = [F.count("*").alias("store_days")]
    for method in ("forecast", "baseline"):
        error = F.col(f"{method}_orders") - F.col("actual_orders")
        metrics += [
            F.sqrt(F.avg(error**2)).alias(f"{method}_rmse"),
            F.avg(F.abs(error)).alias(f"{method}_mae"),
        ]
    return forecast.rollup("store_id").agg(*metrics)
