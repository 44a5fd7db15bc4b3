"""Tests for published snapshots and scratch storage."""

import atexit
import fnmatch
import os
from functools import partial
from types import SimpleNamespace

import pytest

from cardiosift.errors import InputError, SetupError
from cardiosift.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_dir,
)
from cardiosift.sources.store import SnapshotStore, range_to_globs, read_published


def publish(spark, store_dir, rows, **notes):
    snapshot = SnapshotStore(spark, store_dir).draft()
    snapshot.write("numbers", spark.range(rows))
    return snapshot.publish(**notes)


def test_readers_see_only_latest_published_snapshot(spark, tmp_path):
    store_dir = str(tmp_path)
    with pytest.raises(InputError, match="no finished run"):
        SnapshotStore(spark, store_dir).read("numbers")
    publish(spark, store_dir, 1, source="first")
    SnapshotStore(spark, store_dir).draft().write("numbers", spark.range(2))
    assert SnapshotStore(spark, store_dir).read("numbers").count() == 1
    assert SnapshotStore(spark, store_dir).latest().notes == {"source": "first"}
    assert publish(spark, store_dir, 3).name == "edition-00000003"
    assert SnapshotStore(spark, store_dir).read("numbers").count() == 3
    with pytest.raises(InputError, match="has no table 'letters'"):
        SnapshotStore(spark, store_dir).read("letters")


def test_incremental_snapshots_are_read_as_one_table(spark, tmp_path):
    first = publish(spark, str(tmp_path), 2)
    store = SnapshotStore(spark, str(tmp_path))
    for row_count, should_publish in ((3, True), (100, False), (4, True)):
        snapshot = store.draft(extends=store.latest())
        snapshot.write("numbers", spark.range(row_count))
        if should_publish:
            snapshot.publish()
    assert store.latest().spans == [[1, 2], [4, 4]]
    assert read_published(spark, snapshot.address("numbers")).count() == 9
    assert read_published(spark, first.address("numbers")).count() == 2


def test_long_snapshot_range_is_read_with_few_glob_patterns(spark, tmp_path):
    patterns = list(range_to_globs(7, 2345))
    names = [f"{number:08d}" for number in range(3000)]
    assert len(patterns) < 40
    assert [
        name for pattern in patterns for name in fnmatch.filter(names, pattern)
    ] == names[7:2346]
    store = SnapshotStore(spark, str(tmp_path))
    snapshot = None
    for _ in range(20):
        snapshot = store.draft(extends=snapshot)
        snapshot.write("numbers", spark.range(1, numPartitions=1))
    assert snapshot.publish().read("numbers").count() == 20


def test_store_removes_only_snapshots_it_created(spark, tmp_path):
    publish(spark, str(tmp_path), 1)
    store = SnapshotStore(spark, str(tmp_path))
    for _ in range(4):
        store.draft().publish()
        store.remove_own_editions(keep=2)
    assert sorted(
        int(snapshot_dir.name[-8:]) for snapshot_dir in tmp_path.iterdir()
    ) == [1, 4, 5]


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def mock_session_without_checkpoints(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_cluster_session_requires_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_session_without_checkpoints(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(SetupError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_session_without_checkpoints("yarn", {})[0])


def test_local_session_uses_fallback_checkpoint_dir():
    session, checkpoint_dirs = mock_session_without_checkpoints("local[2]", {})
    assert [get_checkpoint_dir(session)] == checkpoint_dirs


def test_only_fallback_checkpoint_dir_is_removed_at_exit(monkeypatch, tmp_path):
    exit_handlers = []
    monkeypatch.setattr(
        atexit,
        "register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    configured_dir = get_checkpoint_dir(
        mock_session_without_checkpoints("local", {CHECKPOINT_SETTING: str(tmp_path)})[
            0
        ]
    )
    fallback_dir = get_checkpoint_dir(mock_session_without_checkpoints("local", {})[0])
    for handler in exit_handlers:
        handler()
    assert os.path.isdir(configured_dir) and not os.path.exists(fallback_dir)
