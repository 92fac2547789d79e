"""Tests for the CLI, run in the shared test SparkSession. The saved API response is synthetic."""

import json

import pytest

from tests.support import collect_sorted_rows
from tillhouse.catalog import discover_queries
from tillhouse.cli import EXIT_TESTS_FAILED, main
from tillhouse.reports import queries as reports
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module", autouse=True)
def requested_settings(spark):
    """Patch the CLI to use the test SparkSession and record the settings each command requests."""
    recorded_settings = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "tillhouse.cli.build_session",
            lambda settings: recorded_settings.append(settings) or spark,
        )
        yield recorded_settings


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def root(small, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    calendar_args = ("--run-time", "2026-02-01", "--holiday", "2026-10-01")
    assert (
        run(
            "daily",
            "--source",
            small,
            "--warehouse",
            warehouse_dir,
            *calendar_args,
            "--stage-times",
            "events",
        )
        == EXIT_TESTS_FAILED
    )
    return warehouse_dir


def test_daily_run_applies_holiday_and_stage_time_options(spark, root):
    warehouse = Warehouse(spark, str(root))
    holidays_df = (
        warehouse.mart("dim_date").read().filter("year = 2026 AND is_public_holiday")
    )
    assert collect_sorted_rows(holidays_df, "date_sk") == [(20261001,)]
    assert (
        not warehouse.mart("fct_order_lifecycle")
        .read()
        .filter("days_to_deliver > 0")
        .isEmpty()
    )


def test_schema_qualified_sql_matches_report(spark, root, tmp_path):
    statement = """
        SELECT store_name, city, sum(net_revenue) AS revenue
        FROM shop.fct_sales JOIN shop.dim_store USING (store_sk) GROUP BY ALL"""
    assert (
        run(
            "sql",
            statement,
            "--warehouse",
            root,
            "--schema",
            "shop",
            "--save",
            tmp_path / "result",
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result"))
    ) == collect_sorted_rows(reports.revenue_by_store(spark, str(root)))


def test_published_marts_are_visible_to_other_sessions(spark, root):
    assert run("publish", "marts", "--warehouse", root) == 0
    assert spark.newSession().table("marts.dim_date").count() == 4 * 365 + 1
    masking_check_df = spark.newSession().sql(
        "SELECT DISTINCT phone = address FROM raw_staging.stg_customers"
    )
    assert collect_sorted_rows(masking_check_df) == [(True,)]


def test_status_sql_test_and_superseded_commands_print_results(root, capsys):
    assert run("status", "--warehouse", root) == 0
    assert "inventory_movements" in capsys.readouterr().out
    assert (
        run("sql", "SELECT DISTINCT phone FROM stg_customers", "--warehouse", root) == 0
    )
    assert "REDACTED" in capsys.readouterr().out
    assert run("test", "--warehouse", root) == EXIT_TESTS_FAILED
    assert "no_flagged" in capsys.readouterr().out
    assert run("superseded", "--warehouse", root) == 0
    table_paths = {
        line.split("/commit=")[0] for line in capsys.readouterr().out.splitlines()
    }
    assert table_paths == {
        f"{root}/audit/test_results",
        f"{root}/raw/cursors",
        f"{root}/published/views",
    }


def test_extract_load_backfill_and_repair_run_standalone(
    spark, small, tmp_path, capsys
):
    (tmp_path / "pages/orders").mkdir(parents=True)
    body = {
        "data": [{"id": "new", "updated_at": "2026-01-31T10:00:00Z"}],
        "has_more": False,
    }
    (tmp_path / "pages/orders/1.json").write_text(json.dumps(body))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert (
        run(
            "extract",
            "--page-files",
            "--source",
            tmp_path / "pages",
            "--warehouse",
            warehouse.root,
        )
        == 0
    )
    assert run("load", "--warehouse", warehouse.root) == 0
    assert collect_sorted_rows(warehouse.raw("orders").read(), "id") == [("new",)]
    assert (
        run(
            "backfill",
            "2024-01-01",
            "2024-02-29",
            "--source",
            small,
            "--warehouse",
            warehouse.root,
        )
        == 0
    )
    assert "loaded 60 day(s)" in capsys.readouterr().out
    assert run("repair", "--warehouse", warehouse.root) == 0
    assert (
        warehouse.raw("orders").read().count()
        == warehouse.lake("orders").read().count()
        > 1
    )


def test_sales_fact_is_built_and_refreshed_with_conf_overrides(
    small, tmp_path, capsys, requested_settings
):
    path_args = ("--source", small, "--warehouse", tmp_path)
    assert (
        run(
            "--conf",
            "spark.app.name=a=b",
            "refresh-sales",
            *path_args,
            "--build-through",
            "2025-06-30",
        )
        == 0
    )
    assert "change_kind" in capsys.readouterr().out
    assert requested_settings[-1] == {"spark.app.name": "a=b"}


def test_queries_are_listed_and_accept_parameters(spark, small, tmp_path, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    output_path = tmp_path / "top"
    assert (
        run(
            "query",
            "top_products",
            "--source",
            small,
            "--set",
            "count=3",
            "--save",
            output_path,
            "--format",
            "csv",
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.csv(str(output_path), header=True), "position"
    ) == [("1",), ("2",), ("3",)]


@pytest.mark.parametrize(
    "assignment, message",
    [
        ("size=3", "no parameter 'size'"),
        ("count=many", "cannot read"),
        ("3", "not of the form"),
    ],
)
def test_invalid_parameters_exit_with_error_message(small, capsys, assignment, message):
    with pytest.raises(SystemExit, match="2"):
        run("query", "top_products", "--source", small, "--set", assignment)
    assert message in capsys.readouterr().err
