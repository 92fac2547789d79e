"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import struct_of
from tillhouse.functions.measures import safe_divide
from tillhouse.sources.literals import create_literal_df

FEATURE_COLUMNS = ("orders", "mean_order_value", "idle_days")

_MAX_STARTS = 5
_MIN_STDDEV = 1e-12


def build_customer_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's RFM features from orders with a positive total placed on or before ``as_of``."""
    return (
        orders.withColumn("day", F.to_date("ordered_at"))
        .filter(
            F.isnotnull("customer_id")
            & (F.col("total_amount") > 0)
            & (F.col("day") <= as_of)
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            safe_divide(F.sum("total_amount"), F.count("*")).alias("mean_order_value"),
            F.datediff(F.lit(as_of), F.max("day")).alias("idle_days"),
        )
    )


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    """Log-transform each feature to limit the influence of very large accounts, then scale to mean 0 and variance 1."""
    return [
        (F.log1p(feature) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]


@dataclass(frozen=True)
class ClusteringModel:
    """Feature scaling parameters and cluster centres in the scaled space. ``spreads`` holds the standard deviations."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features: DataFrame, num_clusters: int = 3, seed: int = 1
    ) -> ClusteringModel:
        """Fit k-means on all customers, retrying with a new seed if any cluster is empty.

        If there are at most ``num_clusters`` distinct feature vectors, each becomes a centre. Raises ``RuntimeError``
        if every attempt leaves a cluster empty.
        """
        means, stddevs = features.select(
            *(
                F.array(*(agg_fn(F.log1p(feature)) for feature in FEATURE_COLUMNS))
                for agg_fn in (F.avg, F.stddev_pop)
            )
        ).first()
        if None in means:
            return cls([], [], [])
        points = features.select(
            F.array(*_standardize_features(means, stddevs)).alias("point")
        )
        distinct_sample = points.distinct().take(num_clusters + 1)
        if len(distinct_sample) <= num_clusters:
            return cls(means, stddevs, sorted(row.point for row in distinct_sample))
        vectors = points.select(array_to_vector(F.col("point")).alias("features"))
        for attempt in range(_MAX_STARTS):
            model = KMeans(
                k=num_clusters,
                seed=seed + attempt,
                initSteps=2 + attempt,
                maxIter=40,
                tol=0.01,
            ).fit(vectors)
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
                return cls(
                    means,
                    stddevs,
                    sorted(centre.tolist() for centre in model.clusterCenters()),
                )
        raise RuntimeError(
            f"each of {_MAX_STARTS} starts left one of the {num_clusters} clusters empty; ask for fewer"
        )

    def nearest(self) -> Column:
        """Return the index of the cluster centre nearest to a customer's features."""
        if not self.centres:
            return F.lit(0)
        point = _standardize_features(self.means, self.spreads)
        distances = (
            sum((value - coord) ** 2 for value, coord in zip(point, centre))
            for centre in self.centres
        )
        candidates = (
            struct_of(distance=distance, number=F.lit(index))
            for index, distance in enumerate(distances)
        )
        return F.array_min(F.array(*candidates))["number"]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame for storage."""
        schema = (
            "means ARRAY<DOUBLE>, spreads ARRAY<DOUBLE>, centres ARRAY<ARRAY<DOUBLE>>"
        )
        return create_literal_df(spark, [asdict(self)], schema)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> ClusteringModel:
        """Deserialise a model from the output of ``to_frame``."""
        return cls(**model_df.first().asDict())
