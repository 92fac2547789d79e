"""Tests for stored tables: read isolation, write semantics and write cost."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows, settings
from tillhouse.sources.folders import Folder, Scratch, new_shared_folder
from tillhouse.sources.tables import ConcurrentWriteError, Table
from tillhouse.sources.warehouse import Warehouse


def pairs(spark, *rows):
    return create_df(spark, "id STRING, value INT", rows)


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(spark, str(tmp_path / "keyed"), key=["id"], max_commits=3)


def test_table_does_not_exist_before_first_write(keyed):
    assert not keyed.exists()
    with pytest.raises(FileNotFoundError):
        keyed.read()


def test_upsert_replaces_whole_rows_and_matches_null_keys(spark, keyed):
    initial_df = keyed.upsert(pairs(spark, ("a", 1), ("b", 2), (None, 3))).read()
    keyed.upsert(pairs(spark, ("b", None), ("c", 4), (None, 5)))
    assert collect_sorted_rows(keyed.read()) == [
        (None, 5),
        ("a", 1),
        ("b", None),
        ("c", 4),
    ]
    assert collect_sorted_rows(initial_df) == [(None, 3), ("a", 1), ("b", 2)]
    previous_version, written_df = keyed.last_write()
    assert collect_sorted_rows(previous_version.read()) == collect_sorted_rows(
        initial_df
    )
    assert collect_sorted_rows(previous_version.read_matching(written_df)) == [
        (None, 3),
        ("b", 2),
    ]


def test_read_matching_returns_current_rows(spark, keyed):
    keyed.upsert(pairs(spark, ("a", 1), ("b", 1), ("c", 2))).upsert(
        pairs(spark, ("b", 2), ("c", 1))
    )
    lookup_df = pairs(spark, ("b", 1), ("b", 1))
    assert collect_sorted_rows(keyed.current().read_matching(lookup_df)) == [("b", 2)]
    assert collect_sorted_rows(keyed.current().read_matching(pairs(spark))) == []
    with pytest.raises(ValueError, match="not part of the key"):
        keyed.current().read_matching(lookup_df, ["value"])


def test_failed_write_preserves_previous_version(spark, keyed):
    keyed.replace(pairs(spark, ("a", 1)))
    with pytest.raises(PySparkException, match="made-up"):
        keyed.replace(
            pairs(spark, ("b", 2)).withColumn(
                "value", F.raise_error(F.lit("made-up fault")).cast("int")
            )
        )
    assert collect_sorted_rows(keyed.read()) == [("a", 1)]
    assert collect_sorted_rows(keyed.upsert(pairs(spark, ("c", 3))).read()) == [
        ("a", 1),
        ("c", 3),
    ]


def test_uncommitted_rows_are_not_read(spark, keyed, monkeypatch):
    keyed.replace(pairs(spark, ("a", 1)))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish_text", lambda *args: None)
        keyed.upsert(pairs(spark, ("lost", 2)))
    assert collect_sorted_rows(keyed.upsert(pairs(spark, ("b", 3))).read()) == [
        ("a", 1),
        ("b", 3),
    ]


def test_concurrent_write_rejects_second_commit(spark, keyed, monkeypatch):
    original_publish = Folder.publish_text

    def publish_after_concurrent_write(folder, name, text):
        monkeypatch.undo()
        keyed.upsert(pairs(spark, ("faster", 1)))
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        keyed.upsert(pairs(spark, ("slower", 2)))
    assert collect_sorted_rows(keyed.read()) == [("faster", 1)]


def test_append_with_same_label_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["id"], max_commits=2)
    for label, value in [("1", 1), ("1", 1), ("2", 2), ("3", 3), ("3", 3)]:
        table.append(pairs(spark, ("a", value)), label)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2), ("a", 3)]


def test_small_batches_do_not_rewrite_large_table(spark, keyed):
    base_dir = keyed.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS id", "0 AS value")
    ).single_folder()
    for value in range(1, 6):
        keyed.upsert(pairs(spark, ("a", value), (f"new {value}", value)))
    assert (
        len({Path(path).parent for path in keyed.read().inputFiles()})
        <= keyed.max_commits
    )
    assert base_dir not in keyed.superseded_folders()
    assert collect_sorted_rows(keyed.read(), "count(*)", "sum(value)") == [(20_006, 20)]


def test_table_sized_batches_trigger_full_compaction(spark, keyed):
    base_dir = keyed.replace(pairs(spark, ("a", 0))).single_folder()
    for value in range(1, 4):
        keyed.upsert(pairs(spark, ("b", value)))
    assert base_dir in keyed.superseded_folders()
    assert collect_sorted_rows(spark.read.parquet(keyed.single_folder())) == [
        ("a", 0),
        ("b", 3),
    ]


def test_read_matching_handles_special_characters_in_keys(spark, keyed):
    expected = [(None, 0), ("", 1), ("${x} \\n", 2), ("it's", 3), ("é😀", 4)]
    keyed.replace(pairs(spark, *expected, ("other", 5)))
    assert (
        collect_sorted_rows(keyed.current().read_matching(pairs(spark, *expected)))
        == expected
    )


def test_schema_evolution_allows_new_columns_and_rejects_missing_columns(spark, keyed):
    keyed.upsert(pairs(spark, ("a", 1))).upsert(
        pairs(spark, ("b", 2)).withColumn("note", F.lit("new"))
    )
    assert collect_sorted_rows(keyed.read()) == [("a", 1, None), ("b", 2, "new")]
    with pytest.raises(ValueError, match="note"):
        keyed.upsert(pairs(spark, ("c", 3)))


def test_append_rejects_keyed_table_and_upsert_requires_key(spark, keyed, tmp_path):
    with pytest.raises(ValueError, match="has a key"):
        keyed.append(pairs(spark))
    with pytest.raises(ValueError, match="no key"):
        Table(spark, str(tmp_path)).upsert(pairs(spark))


def test_scratch_and_default_output_use_shared_checkpoint_dir(spark, tmp_path):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, conf):
        materialized_df, count = Scratch(spark, "test").keep_and_count(
            spark.range(10), F.col("id") < 3
        )
        assert Warehouse(spark).root.startswith(f"{tmp_path}/")
    assert count == 3
    assert all(f"{tmp_path}/" in path for path in materialized_df.inputFiles())


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder(spark, "test")
