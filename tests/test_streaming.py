"""Each stream ends as its SQL states, however its files are cut and ordered and wherever it is stopped."""

from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_spec,
    inject_write_failures,
    collect_sorted_rows,
)
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import merges, queries
from tillhouse.streaming.batches import read_stream

# Each stream with the feeds that it reads and the table that it writes last in a batch.
STREAMS = [
    (queries.stream_ingest_pages, ["api_pages"], "landing/stream"),
    (queries.stream_quarantine_payments, ["payments"], "live/payments"),
    (queries.stream_payment_monitor, ["payments"], "live/weekly_routes"),
    (queries.stream_upsert_orders, ["orders"], "live/orders"),
    (queries.stream_scd2_products, ["products"], "live/product_history"),
    (queries.stream_inventory_daily, ["inventory_movements"], "live/stock_flow"),
    (queries.stream_store_revenue, ["orders", "order_items"], "live/store_revenue"),
]
NUM_PARTS = 3


def write_feed_part(source: str, inbox: Path, names: list[str], part: int) -> None:
    """Add a file with one random part of each named feed, so that copies and corrections land far apart."""
    for name in names:
        table = pq.read_table(f"{source}/erp_{name}.parquet")
        shuffled = Random(1).sample(range(len(table)), len(table))
        folder = inbox / f"erp_{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(shuffled[part::NUM_PARTS]), folder / f"part-{part}.parquet"
        )


def remove_last_commit(output: Path) -> None:
    """Leave the checkpoint as after a stop between a batch's writes and Spark's record of it."""
    (commits,) = output.glob("checkpoints/*/commits")
    last = max(path.name for path in commits.glob("[0-9]*"))
    (commits / last).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def versions(output: Path) -> set[Path]:
    return set(output.glob("*/*/_versions/*.json"))


@pytest.mark.parametrize(
    "stream, names, last_table", STREAMS, ids=[case[0].__name__ for case in STREAMS]
)
def test_cuts_stops_and_replays_lose_and_double_nothing(
    spark, awkward, tmp_path, monkeypatch, stream, names, last_table
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"

    def catch_up():
        return stream(spark, str(inbox), str(output))

    write_feed_part(awkward, inbox, names, 0)
    catch_up()

    write_feed_part(awkward, inbox, names, 1)
    inject_write_failures(monkeypatch, last_table)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        catch_up()
    catch_up()

    written = versions(output)
    remove_last_commit(output)
    catch_up()
    catch_up()
    assert versions(output) == written

    write_feed_part(awkward, inbox, names, 2)
    assert_matches_spec(catch_up(), stream.__name__, awkward)


@pytest.mark.parametrize(
    "first, second", [("orders", "order_items"), ("order_items", "orders")]
)
def test_orders_and_lines_may_come_in_either_order(
    spark, awkward, tmp_path, first, second
):
    inbox = tmp_path / "inbox"
    (inbox / f"erp_{second}.parquet").mkdir(parents=True)
    for name in (first, second):
        for part in range(NUM_PARTS):
            write_feed_part(awkward, inbox, [name], part)
        revenue = queries.stream_store_revenue(
            spark, str(inbox), str(tmp_path / "output")
        )
    assert_matches_spec(revenue, "stream_store_revenue", awkward)


@pytest.mark.parametrize(
    "stream, names",
    [case[:2] for case in STREAMS],
    ids=[case[0].__name__ for case in STREAMS],
)
def test_a_stream_may_start_before_its_first_file(spark, tmp_path, stream, names):
    for name in names:
        (tmp_path / f"erp_{name}.parquet").mkdir()
    assert stream(spark, str(tmp_path)).isEmpty()


def test_a_running_stream_keeps_one_open_row_per_product(spark, awkward, tmp_path):
    warehouse = Warehouse(spark)
    write_feed_part(awkward, tmp_path, ["products"], 0)
    records = read_stream(Feeds(spark, str(tmp_path)), "products")
    running = merges.product_history_job(records, warehouse).start(every="1 second")
    try:
        running.processAllAvailable()
        open_rows = (
            merges.live_product_history(warehouse).read().filter("valid_to IS NULL")
        )
        assert collect_sorted_rows(
            open_rows, "count(*) = count(DISTINCT product_id) AND count(*) > 0"
        ) == [(True,)]
        assert running.isActive
    finally:
        running.stop()


def test_the_monitor_counts_a_year_of_runs_that_arrives_last(spark, medium, tmp_path):
    folder = tmp_path / "erp_payments.parquet"
    folder.mkdir()
    for name, comparison in (("later", ">="), ("earlier", "<=")):
        runs = pq.read_table(
            f"{medium}/erp_payments.parquet",
            filters=[("run_date", comparison, date(2025, 1, 1))],
        )
        pq.write_table(runs, folder / f"{name}.parquet")
        weeks = queries.stream_payment_monitor(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_matches_spec(weeks, "stream_payment_monitor", medium)
