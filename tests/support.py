"""Helpers for building small inputs and for comparing Spark's results with DuckDB's."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import specs
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.tables import Table

_INGEST_METADATA_FIELDS = [("run_date", pa.date32()), ("record_no", pa.int64())]
SCHEMAS = {
    **{
        name: pa.schema(
            [
                *((column, pa.string()) for column in entity.columns),
                *_INGEST_METADATA_FIELDS,
            ]
        )
        for name, entity in ENTITIES.items()
    },
    "api_pages": pa.schema(
        [
            ("page_id", pa.int64()),
            ("entity", pa.string()),
            ("request_cursor", pa.string()),
            ("http_status", pa.int32()),
            ("fetched_at", pa.timestamp("us")),
            ("body", pa.string()),
        ]
    ),
    "watermarks": pa.schema(
        [
            ("entity_name", pa.string()),
            ("last_updated_at", pa.timestamp("us")),
            ("last_run_at", pa.timestamp("us")),
        ]
    ),
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def write_feeds(folder: Path, **tables: list[dict]) -> str:
    """Write all ten source tables as Parquet, leaving unspecified tables empty.

    By default, rows get a sequential ``record_no`` or ``page_id`` and a fixed ``run_date`` or HTTP status 200.
    """
    folder.mkdir(parents=True, exist_ok=True)
    defaults = {"run_date": date(2024, 1, 1), "http_status": 200}
    for name, schema in SCHEMAS.items():
        numbered_rows = enumerate(tables.get(name, []), start=1)
        rows = [
            {**defaults, "record_no": row_number, "page_id": row_number, **row}
            for row_number, row in numbered_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"erp_{name}.parquet"
        )
    return str(folder)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(source_dir) / f"erp_{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW erp_{name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def connect_duckdb_with_tables(
    source_dir: str, *spec_names: str
) -> duckdb.DuckDBPyConnection:
    """Open a connection with ``connect_duckdb`` and materialize the named SQL specs as tables."""
    connection = connect_duckdb(source_dir)
    for name in spec_names:
        connection.execute(f"CREATE TABLE {name} AS {specs.statement(name)}")
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first. Floats are inexact, so they sort as nulls."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (False,) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting the given columns or SQL expressions."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_equals_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame matches the SQL query's columns, types and rows, ignoring row order."""
    sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert (
        df.dtypes == expected_dtypes
    ), f"found {df.dtypes}, expected {expected_dtypes}"
    actual = collect_sorted_rows(df)
    expected = sort_rows(connection.execute(sql).fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_spec(df: DataFrame, spec_name: str, source_dir: str) -> None:
    """Assert that the DataFrame matches the result of the named SQL spec on the feeds in ``source_dir``."""
    assert_equals_sql(df, connect_duckdb(source_dir), specs.statement(spec_name))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After a ``collect``, this is the executed plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_values.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_write_failures(monkeypatch, table: str, times: int = 1) -> list[str]:
    """Make the next ``times`` writes to ``table`` (given as 'layer/table') raise ``OSError``.

    Return a list that records the table path of each failed attempt.
    """
    failed_attempts = []

    def wrap_with_failure(write_method):
        def wrapper(self: Table, *args):
            if self.path.endswith(f"/{table}") and len(failed_attempts) < times:
                failed_attempts.append(self.path)
                raise OSError(f"made-up outage while writing {table}")
            return write_method(self, *args)

        return wrapper

    for method_name in ("replace", "append", "upsert"):
        monkeypatch.setattr(
            Table, method_name, wrap_with_failure(getattr(Table, method_name))
        )
    return failed_attempts
