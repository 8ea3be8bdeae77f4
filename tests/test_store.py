"""Tests for store transactions, compaction and scratch file locations."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterlake.sources import filesystem
from meterlake.sources.scratch import materialize, new_scratch_location
from meterlake.sources.store import PERIOD_COLUMN, Store
from tests.builders import values


def make_partitioned_df(spark, *rows):
    return spark.createDataFrame(
        list(rows), f"{PERIOD_COLUMN} int, key string, amount int"
    )


def test_failed_transaction_rolls_back(spark, store):
    with store.transaction() as txn:
        assert txn.replace("numbers", spark.range(3)) == 3
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.replace("numbers", spark.range(9))
        txn.replace("other", spark.range(1))
        txn.properties["note"] = "unfinished"
        assert txn.read("numbers").count() == 9
        raise KeyboardInterrupt
    for reader in (store, Store(spark, store.location)):
        assert reader.read("numbers").count() == 3
        assert "other" not in reader and not reader.properties


def test_reads_use_snapshot_isolation(spark, store):
    with store.transaction() as txn:
        txn.replace("numbers", spark.range(3))
    snapshot_df = store.read("numbers")
    with store.transaction() as txn:
        txn.replace("numbers", snapshot_df.filter("id > 1"))
        txn.append("numbers", spark.range(7, 8))
    assert snapshot_df.count() == 3
    assert sorted(values(store.read("numbers"))) == [(2,), (7,)]
    assert values(store.last_written("numbers")) == [(7,)]


def test_upsert_rewrites_only_specified_partitions(spark, store):
    with store.transaction() as txn:
        txn.replace(
            "t",
            make_partitioned_df(spark, (1, "a", 1), (2, "b", 1), (2, "c", 1)),
            PERIOD_COLUMN,
        )
    unchanged_dirs = store.folders("t", [1])
    updates_df = make_partitioned_df(spark, (2, "b", 5))
    with store.transaction() as txn:
        txn.upsert("t", updates_df, updates_df.select("key"), [2])
    assert sorted(values(store.read("t"))) == [(1, "a", 1), (2, "b", 5), (2, "c", 1)]
    assert store.folders("t", [1]) == unchanged_dirs
    assert store.read("t", [3]).columns == updates_df.columns


def test_append_writes_one_file_per_small_partition(spark, store):
    df = spark.range(600, numPartitions=20).withColumn(PERIOD_COLUMN, F.col("id") % 3)
    with store.transaction() as txn:
        txn.append("t", df, partition_by=PERIOD_COLUMN)
    assert len(store.read("t").inputFiles()) == 3


def test_unused_folders_lists_only_unreferenced_directories(spark, store):
    with store.transaction() as txn:
        txn.replace("numbers", spark.range(3))
        txn.replace(
            "t", make_partitioned_df(spark, (1, "a", 1), (2, "b", 1)), PERIOD_COLUMN
        )
    first_write_dir = store.folders("t")[0].rsplit("/", 1)[0]
    for period, expected_unused in [
        (1, store.folders("t", [1])),
        (2, [first_write_dir]),
    ]:
        with store.transaction() as txn:
            txn.replace_periods(
                "t", make_partitioned_df(spark, (period, "c", 2)), [period]
            )
        assert store.unused_folders() == expected_unused


@pytest.mark.parametrize(
    ("partition_by", "files"), [(None, 1), (PERIOD_COLUMN, 2), ("key", 3)]
)
def test_compaction_preserves_rows_in_one_file_per_partition(
    spark, store, partition_by, files
):
    batch = [(1, "a", 1), (1, "a", 1), (2, "b=c/d", None), (2, None, 3)]
    with store.transaction() as txn:
        for _ in range(3):
            txn.append("t", make_partitioned_df(spark, *batch), partition_by)
    snapshot_df = store.read("t")
    with store.transaction() as txn:
        assert [txn.compact("t"), txn.compact("t")] == [12, 0]
    assert (
        Counter(values(store.read("t")))
        == Counter(values(snapshot_df))
        == Counter(batch * 3)
    )
    assert (
        len(store.read("t").inputFiles()) == files and len(store.unused_folders()) == 3
    )


def test_compaction_skips_large_directories(spark, store):
    with store.transaction() as txn:
        for row_count in (50_000, 2, 0, 3):
            txn.append("numbers", spark.range(row_count))
        large_dir = txn.folders("numbers")[0]
        assert txn.compact("numbers", below_bytes=20_000) == 5
    assert (
        store.folders("numbers")[0] == large_dir and len(store.folders("numbers")) == 2
    )
    assert store.read("numbers").count() == 50_005


def test_conflicting_commit_is_rejected(spark, store):
    concurrent_store = Store(spark, store.location)
    with store.transaction() as txn:
        txn.properties["owner"] = "first"
    with pytest.raises(FileExistsError), concurrent_store.transaction() as txn:
        txn.properties["owner"] = "second"
    assert Store(spark, store.location).properties == {"owner": "first"}


def test_partition_grain_persists_when_store_is_reopened(spark, tmp_path):
    with Store(spark, str(tmp_path), grain="month").transaction():
        pass
    period = Store(spark, str(tmp_path)).period(F.expr("DATE '2017-03-09'"))
    assert spark.range(1).select(period).first()[0] == 201703


def test_latest_commit_is_found_without_directory_listing(spark, store, monkeypatch):
    monkeypatch.delattr(filesystem, "list_names")
    for version in range(1, 19):
        with store.transaction() as txn:
            txn.properties["version"] = version
        assert Store(spark, store.location).properties == {"version": version}


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    sc = spark.sparkContext
    paths = materialize(spark.range(1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "rows"
        )
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:/work"}
    )
    assert new_scratch_location(configured_session, "rows").startswith(
        "hdfs:/work/meterlake/rows-"
    )
