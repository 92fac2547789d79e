"""Predict an order's cancellation probability from the features available when it is placed."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.sources.folders import Scratch
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse

FEATURE_COLUMNS = (
    "size",
    "has_amount",
    "store",
    "code",
    "has_code",
    "hour",
    "is_night",
)

_DAYTIME_HOURS = (7, 20)
_TYPICAL_LOG_AMOUNT = 9
_ACTIVE_MODEL_PATH = "models/cancellations"
_NUM_HASHED_FEATURES = 2**12
# L2 regularisation strength, expressed as a number of orders so that its effect shrinks as the training set grows.
_PRIOR_ORDERS = 4.0
_SCORE_BINS = 10_000


def build_order_features(orders: DataFrame) -> DataFrame:
    """Build features for each dated order. The ``was_cancelled`` label is null until it is cancelled or delivered."""
    status = F.col("status")
    hour = F.hour("ordered_at")
    has_amount = F.coalesce(F.col("total_amount") > 0, F.lit(False))
    # Log amount, centred on a typical order, rounded to 0.25 and clipped to limit the effect of data entry errors.
    log_amount = F.least(
        F.greatest(
            F.rint(4 * (F.log("total_amount") - _TYPICAL_LOG_AMOUNT)) / 4, F.lit(-5)
        ),
        F.lit(5),
    )
    return orders.filter("ordered_at IS NOT NULL").select(
        "order_id",
        "ordered_at",
        F.when(status.isin("cancelled", "delivered"), status == "cancelled").alias(
            "was_cancelled"
        ),
        F.when(has_amount, log_amount).otherwise(0.0).alias("size"),
        has_amount.alias("has_amount"),
        F.col("store_id").alias("store"),
        F.col("discount_code").alias("code"),
        F.isnotnull("discount_code").alias("has_code"),
        hour.cast("string").alias("hour"),
        (~hour.between(*_DAYTIME_HOURS)).alias("is_night"),
    )


def train_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on all labelled orders.

    Orders with identical features and label are first aggregated into one weighted row, so the input is scanned once
    regardless of the number of iterations. One pseudo-observation per class keeps the fit well defined when the input
    is empty or has only one class.
    """
    spark = features.sparkSession
    pseudo_observations = create_literal_df(
        spark,
        ({"was_cancelled": label, "size": 0.0, "count": 1} for label in (True, False)),
        "was_cancelled BOOLEAN, size DOUBLE, count BIGINT",
    )
    counts = (
        features.filter("was_cancelled IS NOT NULL")
        .groupBy("was_cancelled", *FEATURE_COLUMNS)
        .count()
    )
    training_df = Scratch(spark, "cancellations").keep(
        counts.unionByName(pseudo_observations, allowMissingColumns=True).withColumn(
            "label", F.col("was_cancelled").cast("double")
        )
    )
    num_orders = training_df.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_ORDERS / num_orders,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(training_df))])


def save_model(model: PipelineModel, warehouse: Warehouse) -> None:
    """Save the model to a new folder, preserving earlier versions, then mark it as the active model."""
    folder = f"models/cancellations-{uuid4().hex}"
    model.save(f"{warehouse.root}/{folder}")
    warehouse.table(_ACTIVE_MODEL_PATH).replace(
        create_literal_df(warehouse.spark, [{"folder": folder}], "folder STRING")
    )


def load_model(warehouse: Warehouse) -> PipelineModel:
    """Load the most recently saved model for scoring new orders."""
    return PipelineModel.load(
        f"{warehouse.root}/{warehouse.table(_ACTIVE_MODEL_PATH).read().first().folder}"
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict each order's ``cancel_probability``. Null or unseen feature values do not contribute to the score."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(features).select(
        "order_id", "was_cancelled", probability.alias("cancel_probability")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the labelled orders: counts, ROC AUC and Brier score.

    The AUC is approximated over a fixed number of score bins to avoid a global sort of the orders.
    """
    probability = F.col("cancel_probability")
    was_cancelled = F.col("was_cancelled")
    bins = (
        predictions.filter(was_cancelled.isNotNull())
        .groupBy(F.floor(probability * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(was_cancelled).alias("cancelled"),
            F.count_if(~was_cancelled).alias("delivered"),
            F.sum((probability - was_cancelled.cast("int")) ** 2).alias(
                "squared_error"
            ),
        )
    )
    # Count the delivered orders ranked below a cancelled order. Ties within a bin count as half.
    negatives_below = (
        F.sum("delivered").over(Window.orderBy("bin")) - F.col("delivered") / 2
    )
    num_cancelled = F.sum("cancelled")
    num_delivered = F.sum("delivered")
    return bins.withColumn("pairs_in_order", F.col("cancelled") * negatives_below).agg(
        F.zeroifnull(num_cancelled + num_delivered).alias("orders"),
        F.zeroifnull(num_cancelled).alias("cancelled"),
        safe_divide(
            F.sum("pairs_in_order"), num_cancelled.cast("double") * num_delivered
        ).alias("estimated_area_under_roc"),
        safe_divide(F.sum("squared_error"), num_cancelled + num_delivered).alias(
            "brier_score"
        ),
    )
