"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ba ka la ma na ra sa ta bo ko lo mo".split(),
    "bb": "sch ung ein ver ach zü eit pf ö ber gen ich".split(),
    "cc": "жи ло ны ст ва пр ко ть ща ре ми ду".split(),
}
# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMNS = """
row doc_key text_crc other_doc_key group lot weight rank offset piece task count cell words lines dropped window at
tokens template set_key leader items copied marked classes found verdict digest original axis a.b `q`
""".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate synthetic-language text: about a third of the words are common stop words; the rest rarely repeat."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice((1, 3, 4)))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return the text with a suffix appended to the words at the given positions."""
    return " ".join(
        f"{word}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def make_documents_table(rows) -> pa.Table:
    """Build an Arrow documents table from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, (*row, None if row[1] is None else len(row[1])))
        )
        for row in padded_rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    table = make_documents_table(rows)
    return spark.createDataFrame(with_conflicting_columns(table) if clashing else table)


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column; empty, blank and very long texts; and duplicate texts, rows and ids."""
    return [
        (1, generate_text(1, 80)),
        (2, generate_text(1, 80)),
        (3, None),
        (4, ""),
        (5, " \t\n\x0b\x0c\r "),
        (6, generate_text(6, 60_000)),
        (7, generate_text(7, 80), None, None),
        (8, generate_text(8, 80, "bb"), "bb", "books"),
        (8, generate_text(8, 80, "bb"), "bb", "books"),
        (9, generate_text(9, 80, "cc"), "cc"),
        (9, generate_text(10, 80, "cc"), "cc"),
        (None, generate_text(11, 80)),
        (None, None, None, None),
        (-3, "😀 é İ \x00 12 ẞ "),
    ]


def assert_columns_preserved(rows) -> None:
    """Assert that ``rows`` is non-empty and each conflicting column still holds its original value (its own name)."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
