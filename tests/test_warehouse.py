"""Test warehouse tables and scratch storage."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, stopped_while_writing
from tillbook.sources.scratch import materialize, scratch_scope, get_checkpoint_root
from tillbook.sources.warehouse import Partitioning, Warehouse

ID_RANGE_PARTITIONING = Partitioning("tens", "id DIV 10")


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers")


def ids(df):
    return sorted(row_id for (row_id,) in df.collect())


def test_replace_and_create_if_absent(spark, warehouse, table):
    assert table.create_if_absent(spark.range(2))
    assert not table.create_if_absent(spark.range(9))
    snapshot_df = table.read()
    table.replace(spark.range(5, 7))
    warehouse.register_views("numbers")
    assert (ids(snapshot_df), ids(spark.table("numbers"))) == ([0, 1], [5, 6])


def test_interrupted_write_is_not_visible(spark, table):
    with stopped_while_writing("numbers"):
        table.replace(spark.range(9))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create_if_absent(spark.range(2))
    with stopped_while_writing("numbers"):
        table.replace(spark.range(9))
    assert ids(table.read()) == [0, 1]
    assert [Path(folder).name for folder in table.unused_folders()] == ["v000001"]


def test_append_is_idempotent_per_label(spark, table):
    for label in ["a", "b", "b", "a"]:
        table.append(spark.range(1), label)
    assert ids(table.read()) == [0, 0]


def test_append_unseen_returns_same_rows_on_retry(spark, table):
    table.append_unseen(spark.range(5, 12), "first", ID_RANGE_PARTITIONING)
    for _ in range(2):
        assert ids(table.append_unseen(spark.range(10, 14), "second")) == [12, 13]
    assert ids(table.append_unseen(spark.range(6, 8), "nothing new")) == []
    assert ids(table.read()) == list(range(5, 14))


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    table.replace(spark.range(0, 30, 5), partitioning=ID_RANGE_PARTITIONING)
    original_files = table.read(["0"]).inputFiles()
    table.replace_partitions(spark.range(11, 12), ["1", "2"])
    assert ids(table.read()) == [0, 5, 11]
    assert table.read(["0"]).inputFiles() == original_files


def test_compaction_preserves_rows_and_keeps_latest_append_separate(spark, table):
    for i in range(4):
        table.append(spark.range(i, i + 1), f"batch {i}", ID_RANGE_PARTITIONING)
    for _ in range(2):
        table.compact()
    assert (ids(table.read()), len(table.read().inputFiles())) == ([0, 1, 2, 3], 2)
    assert ids(table.read(label="batch 3")) == [3]


def test_latest_label_per_series_survives_compaction_but_not_replacement(spark, table):
    for label in ["load#a", "feed#0", "feed#1"]:
        table.append(spark.range(1), label)
    table.compact()
    assert table.holds("load#a") and table.holds("feed#1") and table.version() == 3
    table.replace(spark.range(1))
    assert not table.holds("load#a")


def test_upserts_merge_by_key_before_and_after_compaction(spark, warehouse, table):
    def make_batch(start, end, value):
        return spark.range(start, end).withColumn("value", F.lit(value))

    table.upsert(make_batch(0, 900, "old"), "id")
    table.upsert(make_batch(2, 1000, "new"), "id", deleted=F.col("id") > 3)
    table.upsert(make_batch(4, 5, "back"), "id")
    warehouse.publish("upserted", "numbers")
    expected = [(0, "old"), (1, "old"), (2, "new"), (3, "new"), (4, "back")]
    for _ in range(2):
        assert sorted(collect_rows(table.read())) == expected
        assert sorted(collect_rows(spark.table("upserted.numbers"))) == expected
        for end in (6, 2000):
            assert (
                sorted(collect_rows(table.matching(spark.range(3, end))))
                == expected[3:]
            )
        table.compact()


def test_upsert_raises_for_table_without_unique_key(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(ValueError, match="one row per id"):
        table.upsert(spark.range(1), "id")


def test_published_table_reflects_committed_writes_across_sessions(
    spark, warehouse, table
):
    table.replace(spark.range(2))
    warehouse.publish("shop", "numbers")
    sessions = [spark, spark.newSession()]

    def read_ids_per_session():
        return [ids(session.table("shop.numbers")) for session in sessions]

    other_writer = Warehouse(spark, warehouse.root).table("numbers")
    assert read_ids_per_session() == [[0, 1]] * 2
    other_writer.append(spark.range(5, 6), "more")
    with stopped_while_writing("numbers"):
        other_writer.replace(spark.range(9))
    assert read_ids_per_session() == [[0, 1, 5]] * 2
    other_writer.replace(spark.range(9, 11), partitioning=ID_RANGE_PARTITIONING)
    assert read_ids_per_session() == [[9, 10]] * 2
    other_writer.replace(spark.range(0), partitioning=ID_RANGE_PARTITIONING)
    assert read_ids_per_session() == [[]] * 2


def test_writer_removes_only_its_own_superseded_versions(spark, warehouse, table):
    other_writer = Warehouse(spark, warehouse.root).table("numbers")
    other_writer.replace(spark.range(9))
    for count in (3, 2, 1):
        table.replace(spark.range(count))
    table.remove_superseded()
    assert table.folder.names() == ["v000001", "v000002", "v000004"]
    assert ids(table.read()) == ids(other_writer.read()) == [0]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    root = Path(get_checkpoint_root(spark))
    outer_df = materialize(spark.range(2))
    paths_before = set(root.iterdir())
    with scratch_scope():
        assert ids(materialize(outer_df)) == [0, 1]
    assert set(root.iterdir()) == paths_before and ids(outer_df) == [0, 1]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
