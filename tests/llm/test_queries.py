"""Tests for the corpus queries and the pipeline that chains the operators."""

import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    make_documents_table,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_secret_scan import find_expected_spans
from tillhouse import specs
from tillhouse.llm import queries
from tillhouse.llm.documents import read_table

BENCHMARK_ITEM = generate_text(999, 30)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_corpus(folder, rows) -> str:
    pq.write_table(
        with_conflicting_columns(make_documents_table(rows)),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_components, queries.archive_round_trip, queries.line_dedup],
)
def test_query_matches_sql_spec(spark, medium, query):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{medium}/{table}.parquet'")
    expected = connection.execute(specs.statement(query.__name__))
    actual_df = query(spark, medium)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())


def test_secret_digests_match_rule_based_spans(spark, medium):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, medium).collect()
    }
    for document in read_rows(medium, "documents"):
        spans, row = [
            ":".join(map(str, span)) for span in find_expected_spans(document["text"])
        ], rows_by_id[document["doc_id"]]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))


def test_language_prediction_accuracy_on_held_out_set(spark, medium):
    labels = {
        document["doc_id"]: document["lang"]
        for document in read_rows(medium, "documents")
    }
    held_out = queries.language_predictions(spark, medium).filter("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.99 * len(held_out)
        > 0
    )


def test_quality_verdicts_agree_with_labels(spark, medium):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium).collect()
    }
    labeled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_rows(medium, "labels")
    ]
    counts = Counter(
        (quality, row.kept) for quality, row in labeled_rows if not row.base_failed
    )
    assert (
        counts[1, True] > 99 * counts[1, False]
        and counts[0, False] > 4 * counts[0, True]
    )


def test_contamination_flags_only_documents_containing_benchmark_text(spark, medium):
    benchmark_items = [item["text"].lower() for item in read_rows(medium, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].lower() for row in read_rows(medium, "documents")
    }
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    actual = queries.benchmark_contamination(spark, medium).collect()
    assert (
        expected_ids
        and {row.doc_id for row in actual if row.contaminated} == expected_ids
    )


@pytest.mark.parametrize(
    "query", [queries.passage_dedup, queries.shard_layout, queries.source_mix]
)
def test_query_returns_each_document_once(spark, small, query):
    actual_ids = sorted(row.doc_id for row in query(spark, small).collect())
    assert actual_ids == sorted(
        document["doc_id"] for document in read_rows(small, "documents")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (100 + n, generate_text(100 + n, 90, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    bad_rows = [
        (20, "12 34"),
        (21, replace_words(generate_text(1, 80), 40)),
        (22, f"{generate_text(22, 50)} {BENCHMARK_ITEM}"),
    ]
    folder = write_corpus(
        tmp_path,
        [row for row in make_edge_case_rows() if row[0] not in (6, -3)]
        + clean_rows
        + bad_rows,
    )
    docs_df, id_counts_by_stage = read_table(spark, folder, "documents"), []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
    raw, language_filtered, deduplicated, decontaminated, mixed = id_counts_by_stage
    assert raw - language_filtered == Counter([3, 4, 5, 20, None])
    assert language_filtered - deduplicated == Counter([2, 8, 21])
    assert deduplicated - decontaminated == Counter([22])
    assert mixed.keys() < decontaminated.keys()
    assert {
        mixed[doc_id] / row_count for doc_id, row_count in decontaminated.items()
    } == {0, 1, 2}
    sharded_rows = docs_df.collect()
    assert Counter(row.doc_id for row in sharded_rows) == mixed
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
