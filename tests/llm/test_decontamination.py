"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_columns_preserved,
    assert_native_plan,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import documents as document_rules
from tillhouse.llm.decontamination import (
    find_benchmark_leaks,
    decontaminate,
    flag_contamination,
    to_template,
    tokenize,
)

QUESTION_TEMPLATE = (
    "{a} buys {n} {unit} of flour for ${price} and gives half of it to {b}. "
    "If {b} bakes with {m} {unit}, how much of the flour does {last} still have at home?"
)
ITEM = QUESTION_TEMPLATE.format(
    a="Ann", b="Bo", last="Ann", n=12, m=2, unit="kg", price="7.50"
)
PASSAGE = f"Straße {generate_text(90, 49, 'bb')}"
ITEMS = [
    (1, ITEM),
    (2, PASSAGE),
    (3, "name the longest river of the moon"),
    (4, "too short"),
    (5, None),
    (None, ""),
]
ITEMS += [(2, PASSAGE), (6, PASSAGE), (7, "Ann, Bo: 1 2 3 4 5 6 7")]
# Maps each inserted text to its expected leak as (item_id, reparameterised), or None if there is no leak.
CASES = {
    ITEM: (1, False),
    ITEM.upper(): (1, False),
    ITEM.lower().replace(" ", "\n  ").replace(",", ""): (1, False),
    QUESTION_TEMPLATE.format(
        a="Mary Jane",
        b="Émile",
        last="Mary Jane",
        n="1,200",
        m="three",
        unit="lbs",
        price=9,
    ): (1, True),
    QUESTION_TEMPLATE.format(
        a="Eve", b="Max", last="Max", n=8, m=3, unit="kg", price=9
    ): None,
    ITEM.replace("does Ann", "does Bo"): (1, True),
    "Ann buys 12 kg of flour at the market, because Bo bakes bread on Sundays.": None,
    PASSAGE.upper(): (2, False),
    replace_words(PASSAGE, 9, 19, 29, 39): (2, False),
    " ".join(PASSAGE.split()[20:33]): (2, False),
    " ".join(PASSAGE.split()[20:32]): None,
    "name the longest river of the moon": (3, False),
    "name the longest river of the north": None,
    "too short": None,
    "Cy, Di: 9 8 7 6 5 4 3": None,
}


def benchmark(spark, items):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    return spark.createDataFrame(with_conflicting_columns(table))


def test_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    text = F.lit(
        "then Zoë Li ran 3.5km in TWO hours, 20% faster for €1,000$$$ as hours pass"
    )
    actual = spark.range(1).select(to_template(tokenize(text))).first()[0]
    expected = "then <name> ran <number> <unit> in <number> <unit> <number> <unit> faster for <unit> <number>"
    assert actual == [*expected.split(), "as", "hours", "pass"]


@pytest.mark.parametrize("broadcast_bytes", [document_rules.MAX_BROADCAST_BYTES, 0])
def test_flags_only_copied_and_reparameterised_items(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(document_rules, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 40)} {text} {generate_text(n + 50, 40)}")
            for n, text in enumerate(CASES)
        ],
    )
    results = sorted(flag_contamination(docs, benchmark(spark, ITEMS)).collect())
    assert [
        row.leak and (row.leak.item_id, row.leak.reparameterised) for row in results
    ] == list(CASES.values())
    assert all(
        row.contaminated == bool(row.leak) == bool(row.n_items) for row in results
    )
    assert (results[0].leak.coverage, results[0].n_items, results[7].n_items) == (
        1.0,
        1,
        2,
    )


@pytest.mark.parametrize("broadcast_bytes", [document_rules.MAX_BROADCAST_BYTES, 0])
def test_flags_copies_of_placeholder_heavy_items_but_not_similar_lists(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(document_rules, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = {
        1: "Sort these numbers: 12, 7, 45, 3, 88, 21, 9, 60, 34, 15",
        2: "Compute 12 + 37 * 45 - 9 / 3",
        3: "Ann, Bo: 1 2 3 4 5 6 7",
        4: "Eve, Max, Mary Jane, Émile, Zoë, Li",
        5: "3 kg, $4, five miles, 20%",
    }
    copies = [
        (item_id, case_fn(text))
        for item_id, text in items.items()
        for case_fn in (str, str.lower, str.upper)
    ]
    copies.append((4, f"Question\n{items[4].replace(' ', '  ')}\nAnswer"))
    clean_texts = [
        "Compute 13 + 38 * 46 - 8 / 2",
        "Cy, Di, Ed, Flo, Gus, Hal",
        "1 2 3 4 5 6 7 8 9",
        "4 kg, $5, six m, 9%",
    ]
    texts = [text for _, text in copies] + clean_texts
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 40)} {text} {generate_text(n + 50, 40)}")
            for n, text in enumerate(texts)
        ],
    )
    benchmark_df = benchmark(spark, items.items())
    results = sorted(flag_contamination(docs, benchmark_df).collect())
    expected = [(item_id, 1.0) for item_id, _ in copies] + [None] * len(clean_texts)
    assert [
        row.leak and (row.leak.item_id, row.leak.coverage) for row in results
    ] == expected
    assert not any(row.leak.reparameterised for row in results[: 3 * len(items)])
    assert sorted(
        row.doc_id for row in decontaminate(docs, benchmark_df).collect()
    ) == list(range(len(copies), len(texts)))


def test_handles_edge_case_rows(spark):
    contaminated_rows = [
        (20, f"{generate_text(20, 60_000)} {ITEM}"),
        (None, ITEM),
        (9, ITEM),
        (21, ITEM * 50),
        (21, ITEM * 50),
    ]
    docs = documents(spark, make_edge_case_rows() + contaminated_rows, clashing=True)
    benchmark_df = benchmark(spark, ITEMS)
    clean_rows = decontaminate(docs, benchmark_df).collect()
    assert_native_plan(find_benchmark_leaks(docs, benchmark_df))
    assert_columns_preserved(clean_rows)
    assert sorted((row[:2] for row in clean_rows), key=repr) == sorted(
        (row[:2] for row in make_edge_case_rows()), key=repr
    )


def test_handles_empty_documents_and_empty_benchmark(spark):
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    assert (
        not flag_contamination(documents(spark, [(1, ITEM)]), benchmark(spark, []))
        .first()
        .contaminated
    )
