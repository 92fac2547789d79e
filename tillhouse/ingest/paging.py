"""Completeness checks for API extracts: pagination cursor chains and failed requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.graph import shortest_paths
from tillhouse.operators.joins import lookup
from tillhouse.sources.folders import Scratch
from tillhouse.sources.pages import distinct_pages, parse_pages, record_count


def _cursor_key(cursor_col: str) -> Column:
    """Build a unique key for an (entity, cursor) pair. The key is null if the cursor is null."""
    return F.concat(F.length("entity").cast("string"), F.lit(":"), "entity", cursor_col)


def build_cursor_chains(responses: DataFrame) -> DataFrame:
    """Return each valid page with its chain's ``first_page_id``, its ``page_no`` and its pagination status.

    ``first_page_id`` and ``page_no`` are null if the page is unreachable from any first page. ``ending`` is 'last',
    'continues', 'no_cursor' (``has_more`` is set without a next cursor) or 'broken' (no valid page was fetched for the
    next cursor). Cursors are modelled as graph nodes and pages as edges, which avoids a many-to-many join between
    pages that were fetched repeatedly.
    """
    pages = Scratch(responses.sparkSession, "paging").keep(
        parse_pages(distinct_pages(responses)).select(
            "page_id",
            "entity",
            "problem",
            "has_more",
            _cursor_key("request_cursor").alias("asked"),
            F.when(
                F.col("has_more") & (F.col("next_cursor") != ""),
                _cursor_key("next_cursor"),
            ).alias("offered"),
            record_count().alias("record_count"),
        )
    )
    valid_pages = pages.filter("problem IS NULL")
    is_first_page = F.isnull("asked")
    reachable_cursors = shortest_paths(
        edges=valid_pages.selectExpr(
            "asked AS parent", "offered AS node", "page_id AS preference"
        ).dropna(),
        starts=valid_pages.filter(is_first_page)
        .selectExpr("offered AS node", "page_id AS origin")
        .dropna(),
    )
    fetched_cursors = valid_pages.selectExpr(
        "asked AS offered", "true AS is_answered"
    ).distinct()
    pagination_status = (
        F.when(~F.col("has_more"), "last")
        .when(F.isnull("offered"), "no_cursor")
        .when(F.col("is_answered"), "continues")
        .otherwise("broken")
    )
    pages_with_paths = lookup(
        valid_pages, reachable_cursors.withColumnRenamed("node", "asked"), "asked"
    )
    return lookup(pages_with_paths, fetched_cursors, "offered").select(
        "page_id",
        "entity",
        F.when(is_first_page, F.col("page_id"))
        .otherwise(F.col("origin"))
        .alias("first_page_id"),
        # The first page's next cursor is at hop 0 and fetches page 2, hence the offset.
        F.when(is_first_page, 1)
        .otherwise(F.col("hops") + 2)
        .cast("int")
        .alias("page_no"),
        pagination_status.alias("ending"),
        "record_count",
    )


def summarize_request_health(responses: DataFrame) -> DataFrame:
    """Count each entity's responses by outcome, along with its recovered and abandoned cursors.

    A cursor is ``recovered`` if it has both failed and successful responses. It is ``abandoned`` if all of its
    responses failed, which means that the rest of its chain is missing from the run.
    """
    outcomes = {
        "responses": F.lit(True),
        "good": F.isnull("problem"),
        "rate_limited": F.col("http_status") == 429,
        "server_errors": F.col("http_status") >= 500,
        "timeouts": F.col("problem") == "timeout",
        "bad_bodies": F.col("problem").isin("no_body", "malformed_body"),
    }
    has_failures = F.isnotnull("request_cursor") & (F.col("good") < F.col("responses"))
    return (
        parse_pages(distinct_pages(responses))
        .groupBy("entity", "request_cursor")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
        )
        .groupBy("entity")
        .agg(
            *(F.sum(name).alias(name) for name in outcomes),
            F.count_if(has_failures & (F.col("good") > 0)).alias("recovered"),
            F.count_if(has_failures & (F.col("good") == 0)).alias("abandoned"),
        )
    )
