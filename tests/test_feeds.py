"""Tests for feed schema validation across file layouts."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import collect_sorted_rows, write_feeds
from tillhouse.sources.entities import MissingColumnsError
from tillhouse.sources.feeds import Feeds

RUN_DATE = date(2025, 5, 1)


@pytest.fixture
def stores(tmp_path):
    source_dir = write_feeds(
        tmp_path / "given", stores=[{"id": "S1", "run_date": RUN_DATE}]
    )
    return pq.read_table(f"{source_dir}/erp_stores.parquet")


def test_validates_complete_schema_without_triggering_spark_job(
    spark, tmp_path, stores
):
    pq.write_to_dataset(stores, tmp_path / "erp_stores.parquet")
    (tmp_path / "erp_stores.parquet" / "_SUCCESS").write_text("done")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    feed_dfs = [
        Feeds(spark, str(source_dir)).records("stores")
        for source_dir in (tmp_path, tmp_path / "given")
    ]
    assert set(get_job_ids()) <= initial_job_ids
    assert [collect_sorted_rows(df, "id", "run_date") for df in feed_dfs] == [
        [("S1", RUN_DATE)]
    ] * 2


def test_required_column_can_be_partition_column(spark, tmp_path, stores):
    pq.write_to_dataset(
        stores, tmp_path / "erp_stores.parquet", partition_cols=["run_date"]
    )
    assert collect_sorted_rows(
        Feeds(spark, str(tmp_path)).records("stores"), "id", "run_date"
    ) == [("S1", RUN_DATE)]


@pytest.mark.parametrize("partition_cols", [None, ["run_date"]])
def test_missing_column_error_includes_column_name(
    spark, tmp_path, stores, partition_cols
):
    pq.write_to_dataset(
        stores.drop_columns("city"),
        tmp_path / "erp_stores.parquet",
        partition_cols=partition_cols,
    )
    with pytest.raises(MissingColumnsError, match="'stores' lacks the column.s. city$"):
        Feeds(spark, str(tmp_path)).records("stores")


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    (tmp_path / "erp_stores.parquet").mkdir()
    assert Feeds(spark, str(tmp_path)).records("stores").isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Feeds(spark, str(tmp_path)).records("orders")
