"""Build and query a retail data warehouse on Spark.

Exit codes: 0 on success, 1 on error, 2 on invalid arguments, and 3 if the job completed but data tests failed.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import discover_queries
from tillhouse.functions.times import as_utc
from tillhouse.ingest import lake
from tillhouse.ingest.backfill import DAYS_PER_STEP, backfill
from tillhouse.ingest.load import load_warehouse, repair_warehouse
from tillhouse.models.calendar import PUBLIC_HOLIDAYS, Calendar
from tillhouse.models.facts import StageTimes
from tillhouse.models.payments import RefundRule
from tillhouse.models.star import Rules, WarehouseModels
from tillhouse.plans import publish
from tillhouse.plans.daily import STEPS, Retry, run_daily
from tillhouse.plans.refresh import build_sales, refresh_sales
from tillhouse.plans.status import warehouse_status
from tillhouse.quality.suite import check_marts
from tillhouse.session import build_session
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.pages import read_page_files
from tillhouse.sources.warehouse import Warehouse

EXIT_TESTS_FAILED = 3

# Parsers for --set values, keyed by the type of the parameter's default.
_VALUE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    Decimal: Decimal,
}


class UsageError(ValueError):
    """Raised when the arguments are well-formed but invalid for the selected job."""


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"'{text}' is not of the form NAME=VALUE")
    return name, value


def _create_session(args: Namespace) -> SparkSession:
    return build_session(settings=dict(args.conf))


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_create_session(args), args.warehouse)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.format(args.format).option("header", True).save(args.save)
    else:
        df.show(args.rows, truncate=False)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _daily(args: Namespace) -> int | None:
    """Run the daily job, or some of its steps: land, load, snapshot, rebuild the marts and test them."""
    last_day = args.calendar_to or max(
        Calendar.last_day, date(as_utc(args.run_time).year, 12, 31)
    )
    calendar = Calendar(args.calendar_from, last_day, (*PUBLIC_HOLIDAYS, *args.holiday))
    test_report = run_daily(
        _create_session(args),
        args.source,
        args.warehouse,
        args.run_time,
        first_step=args.first_step,
        last_step=args.last_step,
        rules=Rules(calendar, args.refunds, args.stage_times),
        retry=Retry(args.retries, args.retry_pause),
    )
    return EXIT_TESTS_FAILED if test_report and not test_report.passed else None


def _extract(args: Namespace) -> None:
    """Upsert one run's API responses into the lake, then advance the watermarks."""
    warehouse = _open_warehouse(args)
    if args.page_files:
        responses_df = read_page_files(warehouse.spark, args.source)
    else:
        feeds = Feeds(warehouse.spark, args.source)
        lake.seed_lake(feeds, warehouse)
        responses_df = feeds.pages()
    landed_df = lake.extract(responses_df, warehouse, args.run_time)
    _save_or_show(
        landed_df.groupBy("entity", "outcome").count().orderBy("entity", "outcome"),
        args,
    )


def _load(args: Namespace) -> None:
    """Incrementally merge lake changes into the warehouse's raw tables."""
    _save_or_show(load_warehouse(_open_warehouse(args), args.run_time), args)


def _repair(args: Namespace) -> None:
    """Merge the late-arriving, undated and backfilled lake rows that cursor-based loads missed."""
    _save_or_show(repair_warehouse(_open_warehouse(args), args.run_time), args)


def _backfill(args: Namespace) -> None:
    """Backfill the lake for a date range. An interrupted backfill resumes where it left off."""
    warehouse = _open_warehouse(args)
    feeds = Feeds(warehouse.spark, args.source)
    days_loaded = backfill(
        feeds, warehouse, args.first_day, args.last_day, args.days_per_step, args.redo
    )
    for entity, num_days in days_loaded.items():
        print(f"{entity}: loaded {num_days} day(s)")


def _refresh_sales(args: Namespace) -> None:
    """Refresh the sales fact built from the feeds through their latest run, and show the changed rows."""
    warehouse = _open_warehouse(args)
    feeds = Feeds(warehouse.spark, args.source)
    if args.build_through:
        build_sales(feeds, warehouse, args.build_through)
    _save_or_show(refresh_sales(feeds, warehouse), args)


def _test(args: Namespace) -> int | None:
    """Run the data tests on the stored marts."""
    test_report = check_marts(_open_warehouse(args))
    _save_or_show(
        test_report.results.orderBy("status", "table_name", "column_name", "test_name"),
        args,
    )
    return None if test_report.passed else EXIT_TESTS_FAILED


def _publish(args: Namespace) -> None:
    """Publish the marts and staging models as persistent Spark catalog views, which later runs keep up to date."""
    warehouse = _open_warehouse(args)
    publish.publish_marts(warehouse, args.schema)
    if warehouse.is_loaded():
        publish.publish_staging(warehouse, args.staging_schema)


def _sql(args: Namespace) -> None:
    """Run a SQL statement against the stored marts or, if the warehouse is loaded, the staging views."""
    warehouse = _open_warehouse(args)
    publish.register_marts(warehouse)
    if warehouse.is_loaded():
        publish.register_staging(WarehouseModels(warehouse))
    if args.schema:
        publish.publish_marts(warehouse, args.schema)
    _save_or_show(warehouse.spark.sql(args.statement), args)


def _status(args: Namespace) -> None:
    """Show each stored table's row count and latest change, along with the watermarks."""
    _save_or_show(
        warehouse_status(_open_warehouse(args)).orderBy("layer", "table_name"), args
    )


def _superseded(args: Namespace) -> None:
    """List the folders no longer referenced by any table or published view, without deleting them."""
    for folder in publish.unused_folders(_open_warehouse(args)):
        print(folder)


def _list(args: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{_get_doc_summary(query)}")


def _query(args: Namespace) -> None:
    """Run a named query."""
    query = discover_queries()[args.name]
    parameters = _parse_query_parameters(query, args.set)
    _save_or_show(query(_create_session(args), args.source, **parameters), args)


def _parse_query_parameters(
    query: Callable, assignments: Sequence[tuple[str, str]]
) -> dict[str, object]:
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }
    values = {}
    for name, text in assignments:
        if name not in defaults:
            raise UsageError(
                f"{query.__name__} has no parameter '{name}'; it has: {', '.join(defaults) or 'none'}"
            )
        try:
            values[name] = _VALUE_PARSERS.get(type(defaults[name]), str)(text)
        except (ValueError, ArithmeticError) as error:
            raise UsageError(
                f"cannot read '{text}' as a value of {name}, such as {defaults[name]}"
            ) from error
    return values


def _build_parser() -> ArgumentParser:
    source_opts, warehouse_opts, time_opts, output_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    source_opts.add_argument(
        "--source", required=True, help="the folder of the ERP system's deliveries"
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the root folder of the stored tables"
    )
    time_opts.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    output_opts.add_argument(
        "--rows", type=int, default=50, help="how many rows to print"
    )
    output_opts.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    output_opts.add_argument(
        "--format", choices=("parquet", "csv", "json", "orc"), default="parquet"
    )

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--conf",
        **assignment_kwargs,
        help="a Spark setting, which overrides the recommended ones",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_get_doc_summary(run),
            description=_get_doc_summary(run),
        )
        subparser.set_defaults(run=run)
        return subparser

    _add_daily_options(
        add_command("daily", _daily, source_opts, warehouse_opts, time_opts)
    )
    extract_cmd = add_command(
        "extract", _extract, source_opts, warehouse_opts, time_opts, output_opts
    )
    extract_cmd.add_argument(
        "--page-files",
        action="store_true",
        help="the source holds <entity>/<page_id>.json files",
    )
    add_command("load", _load, warehouse_opts, time_opts, output_opts)
    add_command("repair", _repair, warehouse_opts, time_opts, output_opts)
    backfill_cmd = add_command("backfill", _backfill, source_opts, warehouse_opts)
    backfill_cmd.add_argument("first_day", type=date.fromisoformat)
    backfill_cmd.add_argument("last_day", type=date.fromisoformat)
    backfill_cmd.add_argument(
        "--days-per-step",
        type=int,
        default=DAYS_PER_STEP,
        help="progress is saved after each step",
    )
    backfill_cmd.add_argument(
        "--redo",
        action="store_true",
        help="also load the days that are recorded as done",
    )
    refresh_cmd = add_command(
        "refresh-sales", _refresh_sales, source_opts, warehouse_opts, output_opts
    )
    refresh_cmd.add_argument(
        "--build-through",
        type=date.fromisoformat,
        help="first build the fact up to this run day",
    )
    add_command("test", _test, warehouse_opts, output_opts)
    publish_cmd = add_command("publish", _publish, warehouse_opts)
    publish_cmd.add_argument(
        "schema", nargs="?", default=publish.MARTS_SCHEMA, help="for the marts"
    )
    publish_cmd.add_argument("--staging-schema", default=publish.STAGING_SCHEMA)
    sql_cmd = add_command("sql", _sql, warehouse_opts, output_opts)
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument(
        "--schema",
        help="publish the marts in this schema first, for SQL that names one",
    )
    add_command("status", _status, warehouse_opts, output_opts)
    add_command("superseded", _superseded, warehouse_opts)
    add_command("list", _list)
    query_cmd = add_command("query", _query, source_opts, output_opts)
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query_cmd.add_argument(
        "--set",
        **assignment_kwargs,
        help="a parameter of the query, such as output=FOLDER",
    )
    return parser


def _add_daily_options(parser: ArgumentParser) -> None:
    parser.add_argument("--first-step", choices=STEPS, default=STEPS[0])
    parser.add_argument("--last-step", choices=STEPS, default=STEPS[-1])
    parser.add_argument(
        "--retries",
        type=int,
        default=Retry.times,
        help="how often a failed step is tried again",
    )
    parser.add_argument(
        "--retry-pause",
        type=float,
        default=Retry.pause,
        help="seconds before the first retry",
    )
    parser.add_argument(
        "--calendar-from",
        type=date.fromisoformat,
        default=Calendar.first_day,
        metavar="DAY",
    )
    parser.add_argument(
        "--calendar-to",
        type=date.fromisoformat,
        metavar="DAY",
        help="default: the run's year end",
    )
    parser.add_argument(
        "--holiday",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="a further holiday",
    )
    parser.add_argument(
        "--refunds", type=RefundRule, choices=list(RefundRule), default=Rules.refunds
    )
    parser.add_argument(
        "--stage-times",
        type=StageTimes,
        choices=list(StageTimes),
        default=Rules.stage_times,
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return args.run(args) or 0
    except UsageError as error:
        parser.error(str(error))
