"""Tests for stores, text folders and scratch space: atomic commits, merging, and cleanup limited to their own files."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from porchlight.operators.frames import upserted
from porchlight.sources import scratch
from porchlight.sources import store as store_module
from porchlight.sources.files import Folder
from porchlight.sources.keys import Keys
from porchlight.sources.store import ConcurrentCommitError, Store, Table
from tests.helpers import assert_rows_equal, make_df

KEYED_TABLE = Table("keyed", "id int, word string", ("id",))
APPEND_ONLY_TABLE = Table("journal", "id int, word string")


def _write(store: Store, operation: str, table: Table, *rows) -> None:
    with store.transaction() as txn:
        getattr(txn, operation)(table, make_df(store.spark, table.schema, rows))


@pytest.mark.parametrize("untouched", [0, 20_000])
def test_upserts_and_deletes(store, monkeypatch, untouched):
    monkeypatch.setattr(store_module, "CHANGE_SLOTS", 16)
    assert store.read(KEYED_TABLE).dtypes == [("id", "int"), ("word", "string")]
    untouched_rows = [(-n, f"{n * 7919:x}") for n in range(untouched)]
    _write(
        store,
        "upsert",
        KEYED_TABLE,
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        *untouched_rows,
    )
    _write(store, "delete", KEYED_TABLE, (2, None), (2, None), (3, None), (9, None))
    _write(store, "upsert", KEYED_TABLE, (1, None), (3, "again"))
    assert_rows_equal(
        store.read(KEYED_TABLE), [(1, None), (3, "again"), (4, "d"), *untouched_rows]
    )


def test_rewrite_joins_and_writes_only_affected_buckets(
    spark, store, monkeypatch, capsys
):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 8000)
    table = Table("large", KEYED_TABLE.schema, KEYED_TABLE.key, "id")
    rows = {n: f"{n * 7919:x}" for n in range(20_000)}
    _write(store, "replace", table, *rows.items())
    files_before = set(store.read(table).inputFiles())
    for changes in ({7: "changed", -1: "new"}, {}, {7: "again"}):
        changes_df = make_df(spark, table.schema, changes.items())
        rows = rows | changes
        with store.transaction() as txn:
            txn.rewrite(
                table,
                changes_df.select("id"),
                partial(upserted, rows=changes_df, key=table.key),
            )
    result_df = store.read(table)
    assert_rows_equal(result_df, rows.items())
    assert (
        len(
            {path.split("/")[-2] for path in files_before ^ set(result_df.inputFiles())}
        )
        <= 2
        < len(files_before)
    )
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out

    _write(store, "upsert", table, (7, "streamed"), (8, "streamed"))
    assert_rows_equal(
        store.read(table), (rows | {7: "streamed", 8: "streamed"}).items()
    )
    assert_rows_equal(
        store.snapshot().read(table, Keys(make_df(spark, "id int", [(-1,)]))),
        [(-1, "new")],
    )


def test_keys_match_by_exact_string_value(spark):
    keys = Keys(
        make_df(
            spark, "key string", zip(["7", "008", "-9", "9" * 19, "it's\\", "", None])
        )
    )
    assert_rows_equal(
        keys.narrow(make_df(spark, "id bigint", zip([7, 8, -9, None])), "id"),
        [(7,), (-9,)],
    )
    assert_rows_equal(
        keys.narrow(make_df(spark, "id string", zip(["8", "it's\\", "", None])), "id"),
        [("it's\\",), ("",)],
    )


def test_failed_transaction_is_rolled_back(spark, store):
    _write(store, "replace", KEYED_TABLE, (1, "a"))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.replace(KEYED_TABLE, make_df(spark, KEYED_TABLE.schema, [(2, "b")]))
        txn.marks["done"] = "yes"
        raise ZeroDivisionError
    snapshot = Store(spark, store.folder.path).snapshot()
    assert (snapshot.version, snapshot.marks) == (1, {})
    assert_rows_equal(snapshot.read(KEYED_TABLE), [(1, "a")])


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentCommitError), store.transaction() as txn:
        txn.upsert(KEYED_TABLE, make_df(spark, KEYED_TABLE.schema, [(1, "slow")]))
        _write(Store(spark, store.folder.path), "upsert", KEYED_TABLE, (1, "quick"))
    assert_rows_equal(store.read(KEYED_TABLE), [(1, "quick")])


def test_new_reader_sees_latest_commit(spark, store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.marks["n"] = version
        assert Store(spark, store.folder.path).snapshot().marks == {"n": version}


def test_segment_merge_does_not_restore_deleted_rows(store, monkeypatch):
    monkeypatch.setattr(store_module, "SEGMENTS_PER_MERGE", 3)
    _write(
        store, "replace", KEYED_TABLE, *((n, f"{n * 7919:x}") for n in range(20_000))
    )
    _write(store, "delete", KEYED_TABLE, (0, None))
    for n in range(4):
        _write(store, "upsert", KEYED_TABLE, (1, f"take {n}"))
        _write(store, "append", APPEND_ONLY_TABLE, (1, "same"))
    assert [len(segments) for segments in store.snapshot().segments.values()] == [2, 2]
    assert_rows_equal(store.read(KEYED_TABLE).filter("id < 2"), [(1, "take 3")])
    assert_rows_equal(store.read(APPEND_ONLY_TABLE), [(1, "same")] * 4)


def test_writer_deletes_only_its_own_expired_segments(spark, store):
    _write(store, "replace", KEYED_TABLE, (1, "from an earlier run"))
    no_retention_store = Store(spark, store.folder.path, retention_seconds=-1)
    for word in ("second", "third"):
        _write(no_retention_store, "replace", KEYED_TABLE, (1, word))
    retained_segments = sorted(Path(store.folder / "keyed").iterdir())
    assert [int(path.name[8:20]) for path in retained_segments] == [1, 3]
    assert sorted(
        int(path.name)
        for path in Path(store.folder / store_module.COMMITS_DIR).iterdir()
    ) == [1, 3]
    assert [
        path.rpartition("/")[2] for path in no_retention_store.unused_folders()
    ] == [retained_segments[0].name, f"{1:012d}"]
    with pytest.raises(PermissionError):
        no_retention_store.folder.discard("keyed")


def test_large_merges_are_deferred_until_compaction(store, monkeypatch):
    monkeypatch.setattr(store_module, "SEGMENTS_PER_MERGE", 2)
    monkeypatch.setattr(store_module, "MAX_MERGE_BYTES", 100)
    for n in range(3):
        _write(store, "upsert", KEYED_TABLE, (1, f"take {n}"))
    assert len(store.snapshot().segments[KEYED_TABLE.name]) == 3
    store.compact([KEYED_TABLE, APPEND_ONLY_TABLE])
    assert [len(segments) for segments in store.snapshot().segments.values()] == [1]
    assert_rows_equal(store.read(KEYED_TABLE), [(1, "take 2")])


def test_rejects_writes_unsupported_by_table_type(store):
    for operation, table in (("append", KEYED_TABLE), ("upsert", APPEND_ONLY_TABLE)):
        with pytest.raises(ValueError):
            _write(store, operation, table)


def test_scratch_scope_uses_configured_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Folder(spark, spark.conf.get(scratch.CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.matching("*"))
    with scratch.scratch_scope():
        assert scratch.materialize(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.matching("*")) - paths_before) == 1
    assert set(checkpoint_dir.matching("*")) == paths_before


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.for.this.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError):
        scratch.get_checkpoint_dir(spark)
