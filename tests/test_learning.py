"""Tests for the ML models: input parity with reference SQL, holdout performance and model persistence."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_equals_sql,
    connect_duckdb_with_tables,
    create_df,
    collect_sorted_rows,
    write_feeds,
)
from tillhouse.learning import cancellations, clusters, forecast, queries
from tillhouse.models.calendar import Calendar, dim_date
from tillhouse.models.queries import stg_orders
from tillhouse.sources.warehouse import Warehouse


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("feeds", ["large", "awkward"])
def test_clusters_are_compact_and_match_saved_model(spark, request, tmp_path, feeds):
    source = request.getfixturevalue(feeds)
    customers_df = queries.customer_behaviour_clusters(spark, source, str(tmp_path))
    expected_sql = """
        SELECT customer_id, count(*) AS orders, avg(total_amount) AS mean_order_value,
               (DATE '2026-01-10' - max(ordered_at)::DATE)::INT AS idle_days
        FROM stg_orders WHERE customer_id IS NOT NULL AND total_amount > 0 AND ordered_at < '2026-01-11' GROUP BY 1"""
    assert_equals_sql(
        customers_df.drop("cluster_no"),
        connect_duckdb_with_tables(source, "stg_orders"),
        expected_sql,
    )

    data = np.array(
        collect_sorted_rows(customers_df, *clusters.FEATURE_COLUMNS, "cluster_no")
    )
    log_features = np.log1p(data[:, :3])
    labels = data[:, 3].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(labels) == {0, 1, 2}
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(3)]
    )
    squared_distances = ((scaled_features[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(scaled_features)), labels].sum()
        <= 0.65 * (scaled_features**2).sum()
    )

    saved_model = clusters.ClusteringModel.from_frame(
        Warehouse(spark, str(tmp_path)).table("models/customer_clusters").read()
    )
    assert customers_df.where(
        saved_model.nearest() != customers_df.cluster_no
    ).isEmpty()


@pytest.mark.parametrize("amounts", [[], [5], [5, 5, 80], [*[5] * 200, 6, 900]])
def test_few_distinct_feature_vectors_get_one_cluster_each(spark, tmp_path, amounts):
    orders = [
        {
            "id": str(i),
            "customer_id": str(i),
            "total_amount": str(amount),
            "ordered_at": "2025-01-01 00:00:00",
        }
        for i, amount in enumerate(amounts)
    ]
    assignments = collect_sorted_rows(
        queries.customer_behaviour_clusters(
            spark, write_feeds(tmp_path, orders=orders)
        ),
        "cluster_no",
    )
    assert len(assignments) == len(amounts)
    assert len(set(assignments)) == len(set(amounts))


@pytest.mark.parametrize("feeds, least_area", [("large", 0.68), ("medium", 0.58)])
def test_cancellation_model_meets_holdout_auc_threshold(
    spark, request, tmp_path, feeds, least_area
):
    scored_df = queries.order_cancellation_model(
        spark, request.getfixturevalue(feeds), str(tmp_path)
    )
    labelled_pdf = scored_df.where("was_cancelled IS NOT NULL").toPandas()
    auc = area_under_roc(labelled_pdf.was_cancelled, labelled_pdf.cancel_probability)
    assert auc >= least_area
    metrics = Warehouse(spark, str(tmp_path)).audit("cancellation_model").read().first()
    assert (metrics.orders, metrics.estimated_area_under_roc) == (
        len(labelled_pdf),
        pytest.approx(auc, abs=0.001),
    )


@pytest.mark.parametrize("feeds", ["awkward", "empty"])
def test_saved_model_scores_every_new_order(spark, request, awkward, tmp_path, feeds):
    source = request.getfixturevalue(feeds)
    scored_df = queries.order_cancellation_model(spark, source, str(tmp_path))
    expected_sql = """
        SELECT order_id, CASE status WHEN 'cancelled' THEN true WHEN 'delivered' THEN false END AS was_cancelled
        FROM stg_orders WHERE ordered_at >= '2025-07-01'"""
    assert_equals_sql(
        scored_df.drop("cancel_probability"),
        connect_duckdb_with_tables(source, "stg_orders"),
        expected_sql,
    )
    model = cancellations.load_model(Warehouse(spark, str(tmp_path)))
    rescored_df = cancellations.score(
        model, cancellations.build_order_features(stg_orders(spark, awkward))
    )
    assert all(
        0 < probability < 1
        for (probability,) in collect_sorted_rows(rescored_df, "cancel_probability")
    )


@pytest.mark.parametrize(
    "feeds, most_error",
    [("large", 0.9), ("medium", 1.1), ("awkward", None), ("empty", None)],
)
def test_forecast_covers_quarter_with_bounded_error_relative_to_baseline(
    spark, request, tmp_path, feeds, most_error
):
    source = request.getfixturevalue(feeds)
    forecast_df = queries.store_orders_forecast(spark, source, str(tmp_path))
    expected_sql = """
        WITH trained AS (
            SELECT store_id, count(*) / 639 AS baseline_orders, DATE '2025-10-01' + unnest(range(92))::INT AS day
            FROM stg_orders SEMI JOIN stg_stores USING (store_id)
            WHERE ordered_at >= '2024-01-01' AND ordered_at < '2025-10-01' GROUP BY store_id
        )
        SELECT t.store_id, day AS forecast_date, count(order_id) AS actual_orders, baseline_orders
        FROM trained t LEFT JOIN stg_orders o ON o.store_id = t.store_id AND ordered_at::DATE = day GROUP BY ALL"""
    assert_equals_sql(
        forecast_df.drop("forecast_orders"),
        connect_duckdb_with_tables(source, "stg_orders", "stg_stores"),
        expected_sql,
    )
    pdf = forecast_df.toPandas()
    assert pdf.forecast_orders.between(0, 1e9).all()
    if most_error:
        squared_errors = {
            name: ((pdf[f"{name}_orders"] - pdf.actual_orders) ** 2)
            for name in ("forecast", "baseline")
        }
        assert (
            squared_errors["forecast"].sum()
            <= most_error * squared_errors["baseline"].sum()
        )
        overall_metrics = (
            Warehouse(spark, str(tmp_path))
            .audit("forecast_errors")
            .read()
            .where("store_id IS NULL")
            .first()
        )
        assert overall_metrics.forecast_rmse == pytest.approx(
            squared_errors["forecast"].mean() ** 0.5
        )


def test_forecast_has_no_leakage_after_training_cutoff(spark):
    dates_df = dim_date(spark, Calendar(date(2024, 1, 1), date(2024, 1, 31)))
    training_cutoff = date(2024, 1, 21)

    def run_forecast(holdout_orders: int):
        counts = [
            ("S1", date(2024, 1, day), day % 7 + 1 if day <= 21 else holdout_orders)
            for day in range(1, 32)
        ]
        daily_df = create_df(spark, "store_id STRING, date DATE, orders BIGINT", counts)
        return collect_sorted_rows(
            forecast.forecast_orders(daily_df, dates_df, training_cutoff),
            "forecast_date",
            "forecast_orders",
        )

    assert dict(run_forecast(1)) == pytest.approx(dict(run_forecast(1000)))
