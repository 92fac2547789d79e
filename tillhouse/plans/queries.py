"""Named multi-step jobs over a feed directory. Each writes tables under ``output`` and reports from those tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import RUN_TIME, YEAR_CLOSE
from tillhouse.models.star import MARTS, FeedModels, read_marts
from tillhouse.operators.merge import union_all
from tillhouse.plans.refresh import build_sales, refresh_sales
from tillhouse.quality.audits import null_counts
from tillhouse.reports.published import report_pack
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.folders import Scratch
from tillhouse.sources.warehouse import Warehouse

QUARTERLY_REVENUE_BY_CITY_AND_CATEGORY = """
    SELECT d.year, d.quarter, s.city, p.category,
           count(*) AS lines, sum(f.quantity) AS units, CAST(sum(f.net_revenue) AS DECIMAL(38,2)) AS revenue
    FROM fct_sales f
    LEFT JOIN dim_date d USING (date_sk)
    LEFT JOIN dim_store s USING (store_sk)
    LEFT JOIN dim_product p USING (product_sk)
    GROUP BY ALL
"""


def fct_sales_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cut_off: date = YEAR_CLOSE,
) -> DataFrame:
    """Build the sales fact table as of ``cut_off``, merge in later runs, and return the changed rows."""
    feeds = Feeds(spark, source)
    warehouse = Warehouse(spark, output)
    build_sales(feeds, warehouse, through=cut_off)
    return refresh_sales(feeds, warehouse)
