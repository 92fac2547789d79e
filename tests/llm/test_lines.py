import random

import numpy as np
import pytest

from tests.llm.support import (
    ascii_lower,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tillhouse.llm.cuckoo import CuckooFilter
from tillhouse.llm.lines import LineIndex, drop_shared_lines


def compute_expected_results(rows, indexed=None) -> list[tuple]:
    def normalise_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    def get_sort_key(doc_id: int | None) -> float:
        return float("inf") if doc_id is None else doc_id

    doc_ids_by_line, results = {}, []
    for doc_id, text, *_ in rows if indexed is None else indexed:
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(normalise_line(line), set()).add(
                get_sort_key(doc_id)
            )
    min_id_by_line = {
        line: min(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 10 and len(ids) > 1
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if min_id_by_line.get(normalise_line(line), get_sort_key(doc_id))
            == get_sort_key(doc_id)
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(results, key=repr)


def extract_results(rows) -> list[tuple]:
    return sorted(
        ((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows), key=repr
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    retained, removed, absent = np.random.default_rng(1).integers(
        -(2**63), 2**63, (3, 7000)
    )
    cuckoo = CuckooFilter.with_capacity(14_000)
    cuckoo.add(np.concatenate([retained, removed]))
    assert cuckoo.table.shape == (4096, 4) and cuckoo.room >= 0
    cuckoo = CuckooFilter.from_bytes(cuckoo.table.tobytes(), 4096)
    cuckoo.remove(removed)
    assert (
        cuckoo.contains(retained).all()
        and cuckoo.contains(np.concatenate([removed, absent])).sum() < 10
    )


def test_cuckoo_filter_has_no_false_negatives_over_capacity():
    hashes = np.random.default_rng(2).integers(-(2**63), 2**63, 40).repeat(2)
    cuckoo = CuckooFilter.with_capacity(8)
    cuckoo.add(hashes)
    assert cuckoo.contains(hashes).all() and cuckoo.room < 0
    cuckoo.remove(hashes)
    with pytest.raises(KeyError):
        cuckoo.remove(hashes[:1])


def test_normalises_line_keys_and_handles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (
            20,
            "All Rights Reserved\nnine char\nall rights reserved\nÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀😀😀😀😀\nten chars!\n",
        ),
        (
            21,
            "\t ALL rights reserved\r\nnine char\néééééééééé\n😀😀😀😀😀😀😀😀😀\nten chars!\n ten chars!\nten chars!",
        ),
        (22, "only here, twice\nonly here, twice"),
        (None, "ten chars!"),
    ]
    results = drop_shared_lines(documents(spark, rows, clashing=True)).collect()
    assert_columns_preserved(results)
    assert extract_results(results) == compute_expected_results(rows)
    assert {row.doc_id: row.n_dropped for row in results if row.n_dropped} == {
        2: 1,
        21: 3,
        None: 1,
    }


def test_incremental_index_updates_match_full_rebuild(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (n, "\n".join(generate_text(rng.randrange(300), 4) for _ in range(12)))
        for n in range(60)
    ]
    docs = documents(spark, rows)

    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), shards=3)

    open_index().insert(docs.filter("doc_id >= 50"))
    open_index().insert(docs.filter("doc_id < 55"))
    assert extract_results(
        open_index().apply(docs).collect()
    ) == compute_expected_results(rows)

    open_index().delete(
        docs.filter("doc_id < 20").union(documents(spark, [(99, ""), (3, "")]))
    )
    assert extract_results(
        open_index().apply(docs).collect()
    ) == compute_expected_results(rows, indexed=rows[20:])

    open_index().compact()
    assert extract_results(
        open_index().insert_and_apply(docs).collect()
    ) == compute_expected_results(rows)

    open_index().delete(docs)
    assert open_index().counts().collect() == []
    assert not any(
        any(shard.slots) for shard in open_index()._table("filters").collect()
    )


def test_handles_empty_input_and_empty_index(spark, tmp_path):
    assert drop_shared_lines(documents(spark, [])).collect() == []
    result_df = LineIndex(spark, str(tmp_path)).apply(
        documents(spark, make_edge_case_rows())
    )
    assert extract_results(result_df.collect()) == compute_expected_results(
        make_edge_case_rows(), indexed=[]
    )
