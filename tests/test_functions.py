"""Boundary-value tests for column expressions. All names, emails and malformed strings are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from hashlib import md5

import pytest

from tests.support import create_df, collect_sorted_rows, settings
from tillhouse.functions import keys, masking, measures, times
from tillhouse.functions.readers import ColumnKind, parse_column

VALID_VALUES = {
    ColumnKind.TIME: {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "  2024-01-01T00:30:00+01:00 ": datetime(2023, 12, 31, 23, 30),
        "2024-02-29T23:45:00.25-00:30": datetime(2024, 3, 1, 0, 15, 0, 250_000),
        "1969-12-31T23:59:59.999999+23:59": datetime(1969, 12, 31, 0, 0, 59, 999_999),
    },
    ColumnKind.DATE: {
        "2020-02-29": date(2020, 2, 29),
        " 1999-12-31 ": date(1999, 12, 31),
    },
    ColumnKind.MONEY: {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "-0.004": Decimal("0.00"),
        " +7 ": Decimal("7.00"),
        "9999999999.994": Decimal("9999999999.99"),
        "1." + "4" * 60: Decimal("1.44"),
    },
    ColumnKind.PERCENT: {"12.505": Decimal("12.51"), "999.99": Decimal("999.99")},
    ColumnKind.COUNT: {"007": 7, "+4": 4, "-2147483648": -(2**31), "0" * 30 + "1": 1},
    ColumnKind.FLAG: {
        "TRUE": True,
        "t": True,
        " Yes": True,
        "y": True,
        "1": True,
        "f": False,
        "No": False,
        "0": False,
    },
}
INVALID_VALUES = {
    ColumnKind.TIME: [
        "2024",
        "2024-01-01",
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:60",
        "2024-1-1T10:00:00",
        "2024-01-01T10:00:00.1234567",
        "2024-01-01T10:00:00+01",
        "2024-01-01T10:00:00 UTC",
        "2024-01-01T10:00:00Z\n",
    ],
    ColumnKind.DATE: ["2021-02-29", "2021-01", "2021-01-01T00:00:00"],
    ColumnKind.MONEY: [
        "1e3",
        "1,250.00",
        ".5",
        "5.",
        "9999999999.995",
        "NaN",
        "\t5",
        "٣",
    ],
    ColumnKind.PERCENT: ["999.995", "10%"],
    ColumnKind.COUNT: ["1.0", "2147483648", "--1"],
    ColumnKind.FLAG: ["on", "2", "tr"],
}


def md5_hex(text: str) -> str:
    return md5(text.encode()).hexdigest()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", VALID_VALUES)
def test_parse_column_accepts_only_supported_formats(spark, kind, ansi):
    expected = VALID_VALUES[kind] | dict.fromkeys(
        [*INVALID_VALUES[kind], "", " ", None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = create_df(spark, "text STRING", [(text,) for text in expected])
        assert (
            dict(raw_df.select("text", parse_column(kind, "text")).collect())
            == expected
        )


def test_surrogate_key_concatenates_columns_with_null_placeholder(spark):
    df = create_df(
        spark,
        "day DATE, product STRING, store STRING",
        [(date(2024, 2, 5), "Pé", None)],
    )
    actual = df.select(
        keys.surrogate_key("day", "product", "store"), keys.date_key("day")
    ).first()
    assert tuple(actual) == (
        md5_hex(f"2024-02-05-Pé-{keys.NULL_KEY_PLACEHOLDER}"),
        20240205,
    )


def test_version_id_strips_trailing_zeros_from_fractional_seconds(spark):
    timestamps = [
        datetime(2024, 2, 15, 9, 30),
        datetime(2024, 2, 15, 9, 30, 0, 250_000),
    ]
    df = create_df(
        spark, "id STRING, since TIMESTAMP_NTZ", [("C1", ts) for ts in timestamps]
    )
    actual = [row[0] for row in df.select(keys.version_id("id", "since")).collect()]
    assert actual == [
        md5_hex("C1|2024-02-15 09:30:00+00"),
        md5_hex("C1|2024-02-15 09:30:00.25+00"),
    ]


def test_masking_abbreviates_names_hashes_emails_and_extracts_domains(spark):
    people = [
        ("\U0001d4d0da", "Obi", " Ada@Mail.Example "),
        ("", "Obi", "none"),
        (None, "Obi", None),
    ]
    masked_df = create_df(
        spark, "first STRING, last STRING, email STRING", people
    ).select(
        masking.initial_and_surname("first", "last"),
        masking.email_hash("email"),
        masking.email_domain("email"),
    )
    assert [tuple(row) for row in masked_df.collect()] == [
        ("\U0001d4d0. Obi", md5_hex("ada@mail.example"), "Mail.Example "),
        (". Obi", md5_hex("none"), ""),
        (None, None, None),
    ]


def test_time_arithmetic_ignores_session_timezone_dst(spark):
    start = datetime(2024, 3, 10, 2, 30)
    intervals = [(start, start + timedelta(hours=hours)) for hours in (47, -30, 24)]
    result_df = create_df(spark, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", intervals).select(
        times.elapsed_days("a", "b"),
        times.elapsed_seconds("a", "b"),
        times.period_start("b", "week"),
    )
    assert collect_sorted_rows(result_df) == [
        (-1, -30 * 3600, date(2024, 3, 4)),
        (1, 24 * 3600, date(2024, 3, 11)),
        (1, 47 * 3600, date(2024, 3, 11)),
    ]


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    lagos_midnight = datetime(2026, 2, 1, tzinfo=timezone(timedelta(hours=1)))
    assert spark.range(1).select(times.timestamp_literal(lagos_midnight)).first()[
        0
    ] == datetime(2026, 1, 31, 23)


def test_measures_handle_division_by_zero_and_min_int(spark):
    df = create_df(spark, "least INT, zero INT", [(-(2**31), 0)])
    result_df = df.select(
        measures.units_out("least"),
        measures.units_in("least"),
        measures.safe_divide("least", "zero"),
    )
    assert collect_sorted_rows(result_df) == [(2**31, 0, None)]
