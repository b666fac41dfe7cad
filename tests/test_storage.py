"""Tests for atomic table and file writes and recovery from writer failures."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from stationlake.session import settings
from stationlake.storage import scratch
from stationlake.storage.folders import Folder
from stationlake.storage.objects import open_store
from stationlake.storage.tables import StoredTable
from tests.build import data_files, collect_sorted


class SimulatedFailure(Exception):
    pass


def make_counter_table(spark, root):
    table = StoredTable(spark, root, "n bigint, part bigint", ("part",))
    table.overwrite(spark.range(3).selectExpr("id * 10 AS n", "id AS part"))
    return table


def plus_one(stored):
    return stored.filter("part < 2").withColumn("n", col("n") + 1)


def test_unwritten_table_is_empty(spark, root):
    assert StoredTable(spark, root, "n bigint").read().collect() == []


def test_named_update_is_idempotent(spark, root):
    table = make_counter_table(spark, root)
    for change_id in ("first", "first", "second"):
        table.update(plus_one, once=change_id)
    assert collect_sorted(table.read()) == [(2, 0), (12, 1), (20, 2)]
    assert not list(Path(f"{root}.changes").rglob("*.parquet"))


@pytest.mark.parametrize(
    ("owner", "step"),
    [(StoredTable, "clear"), (Folder, "move"), (Folder, "merge_into")],
)
@pytest.mark.parametrize("step_finished", [False, True])
def test_update_retried_after_interrupted_commit_applies_exactly_once(
    spark, root, monkeypatch, owner, step, step_finished
):
    table = make_counter_table(spark, root)
    original_step = getattr(owner, step)

    def failing_step(*args):
        if step_finished:
            original_step(*args)
        else:
            shutil.rmtree(f"{root}/part=1")
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(owner, step, failing_step)
        table.update(plus_one, once="only")
    table.update(plus_one, once="only")
    assert collect_sorted(table.read()) == [(1, 0), (11, 1), (20, 2)]


def test_recovery_commits_staged_files_without_rewriting(spark, root, monkeypatch):
    def get_parquet_inodes(directory):
        return {path.stat().st_ino for path in Path(directory).rglob("*.parquet")}

    table = make_counter_table(spark, root)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(StoredTable, "clear")
        table.update(plus_one)
    staged_inodes = get_parquet_inodes(f"{root}.changes")
    table.recover()
    assert (
        get_parquet_inodes(root) - get_parquet_inodes(f"{root}/part=2") == staged_inodes
    )


def test_append_retried_after_partial_commit_applies_exactly_once(
    spark, root, monkeypatch
):
    table = make_counter_table(spark, root)
    original_move = Folder.move
    files_before = data_files(root)
    append_df = spark.range(1, 5).selectExpr("bigint(7) AS n", "id AS part")

    def move_then_fail(*args):
        original_move(*args)
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Folder, "move", move_then_fail)
        table.append(lambda: append_df, once="delivery")
    table.append(lambda: append_df, once="delivery")
    assert collect_sorted(table.read().filter("n = 7"), "part") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert files_before.items() <= data_files(root).items()


def test_failed_write_keeps_existing_file_and_leaves_no_temp_files(spark, root):
    store = open_store(spark, f"file:{root}")
    with store.replace("2024/3/a.xlsx") as stream:
        stream.write(b"whole")
    with pytest.raises(SimulatedFailure), store.replace("2024/3/a.xlsx") as stream:
        stream.write(b"ha")
        raise SimulatedFailure
    assert [path.read_bytes() for path in Path(root, "2024/3").iterdir()] == [b"whole"]


@pytest.mark.parametrize(
    "key", ["../a.xlsx", "2024/../../a.xlsx", "/a.xlsx", "2024//a.xlsx"]
)
def test_store_rejects_unsafe_keys(spark, root, key):
    with pytest.raises(ValueError):
        open_store(spark, root).path(key)


def test_settings_are_restored_after_error(spark):
    with pytest.raises(SimulatedFailure), settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        raise SimulatedFailure
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_cluster_requires_shared_scratch_directory():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda directory: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    session = make_cluster_session({scratch.CHECKPOINT_DIR_SETTING: "hdfs:///shared/"})
    assert scratch.unique_run_path(session, "job").startswith(
        "hdfs:///shared/stationlake/job-"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.unique_run_path(make_cluster_session({}), "job")
