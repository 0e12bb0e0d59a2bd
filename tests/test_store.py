from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from clerkwork import Store
from clerkwork.operators.scratch import (
    materialize,
    materialize_all,
    new_scratch_path,
    scratch_scope,
)
from tests.support import assert_rows


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int").coalesce(1)


def test_reopened_store_reads_latest_commit(spark, store):
    for commit_number in range(1, 12):
        with store.transaction() as transaction:
            transaction.set_mark("number", commit_number)
        assert Store(spark, store.root).mark("number") == commit_number


def test_overwrite_retains_old_files_for_existing_readers(spark, store):
    store.publish(table=pairs(spark, ("a", 1)))
    snapshot_df = store.read("table")
    store.publish(table=pairs(spark, ("b", 2)))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(store.read("table"), [("b", 2)])


def test_publish_is_atomic_when_one_write_fails(spark, store):
    store.publish(good=pairs(spark, ("a", 1)))
    failing_df = spark.range(1).select(F.raise_error("lost").cast("int").alias("value"))
    with pytest.raises(Exception, match="lost"):
        store.publish(good=pairs(spark, ("b", 2)), bad=failing_df)
    reopened = Store(spark, store.root)
    assert reopened.names() == ["good"]
    assert_rows(reopened.read("good"), [("a", 1)])


def test_concurrent_transactions_reject_the_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.set_mark("writer", "slow")
        with Store(spark, store.root).transaction() as fast_txn:
            fast_txn.set_mark("writer", "quick")
    assert store.mark("writer") == "quick"


def test_compaction_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr("clerkwork.sinks.store.PARTS_PER_MERGE", 2)
    all_rows = []
    for batch_id in range(11):
        rows = [("always", batch_id), (f"key{batch_id // 3}", batch_id)]
        all_rows += rows
        with store.transaction() as transaction:
            transaction.upsert("latest", pairs(spark, *rows), ["key"])
            transaction.append("all", pairs(spark, *rows), ["key"])
            assert_rows(transaction.written("latest"), rows)
        assert (
            len(store.folders("latest"))
            == len(store.folders("all"))
            == batch_id.bit_count() + 1
        )
    assert_rows(store.read("latest"), dict(all_rows).items())
    assert_rows(store.read("all"), all_rows)


def test_partitioned_appends_preserve_types_and_column_order(spark, store):
    for rows in ([("007", 1), ("a/b", 2)], [], [("007", 3)]):
        with store.transaction() as transaction:
            transaction.append("table", pairs(spark, *rows), ["key"])
    assert_rows(store.read("table"), [("007", 1), ("a/b", 2), ("007", 3)])
    assert (Path(store.folders("table")[0]) / "key=007").is_dir()


def test_append_rejects_schema_mismatch(spark, store):
    store.publish(table=pairs(spark, ("a", 1)))
    with pytest.raises(ValueError, match="columns"), store.transaction() as transaction:
        transaction.append("table", spark.range(1))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        inner_dfs = materialize_all(spark.range(2), spark.range(3))
        assert all(map(exists_on_disk, inner_dfs))
    assert exists_on_disk(outer_df)
    assert not any(map(exists_on_disk, inner_dfs))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context))
