"""Tests for intermediate table storage and concurrent actions."""

import time
from types import SimpleNamespace

import pytest

from debitwatch.session import run_concurrently
from debitwatch.storage import (
    OwnedFolders,
    IterationCheckpoint,
    exists,
    materialize,
    shared_dir,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed


def test_iteration_checkpoint_keeps_only_latest_table(spark):
    checkpoint = IterationCheckpoint("numbers")
    first_df = checkpoint.store(spark.range(3))
    second_df = checkpoint.store(first_df.where("id > 0"))
    assert not any(exists(spark, file) for file in first_df.inputFiles())
    assert second_df.count() == 2


def test_only_folders_created_by_current_run_can_be_removed(spark, tmp_path):
    existing_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    owned_folders = OwnedFolders(spark)
    existing_dir.mkdir()
    owned_folders.claim(map(str, (existing_dir, new_dir)))
    new_dir.mkdir()
    assert [
        owned_folders.remove(str(path)) for path in (existing_dir, new_dir, tmp_path)
    ] == [False, True, False]
    assert list(tmp_path.iterdir()) == [existing_dir]
