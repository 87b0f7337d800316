"""Tests that writes to stored tables are atomic."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from dropvault.session import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_checkpoint_dir,
)
from dropvault.storage import Folder, Journal
from tests.comparing import rows


@pytest.fixture
def table(warehouse):
    return warehouse.mart("numbers")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "if(id < 7, id, raise_error('executor lost')) AS id"
            )
        )
    table.draft(spark.range(5, 9))
    assert rows(table.read()) == [(0,), (1,)]


def test_overwriting_a_table_from_itself_preserves_reader_snapshots(spark, table):
    table.append(spark.range(2))
    snapshot_df, (old_folder,) = table.read(), table.folders()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (rows(snapshot_df), rows(table.read())) == ([(0,), (1,)], [(10,), (11,)])
    assert table.unused_folders() == [old_folder] and Path(old_folder).is_dir()


def test_rewriting_a_partition_overwrites_only_that_partition(spark, table):
    table.replace_parts(spark.range(4), col("id") % 2)
    table.append(spark.range(7, 8), part="1")
    assert rows(table.read()) == [(0,), (2,), (7,)]
    assert rows(table.read(["0"])) == [(0,), (2,)]


def test_compaction_preserves_concurrent_appends(spark, table):
    def append_during_compaction(stored_df):
        table.append(spark.range(3, 5))
        return stored_df

    table.append(spark.range(3))
    table.rewrite(table.parts(), append_during_compaction)
    assert rows(table.read()) == [(n,) for n in range(5)]


def test_small_partition_is_written_as_one_file_regardless_of_task_count(spark, table):
    table.replace_parts(spark.range(0, 100, 1, 10), col("id") % 2)
    assert [
        len(list(Path(folder).glob("*.parquet"))) for folder in table.folders()
    ] == [1, 1]


def test_only_the_first_of_two_conflicting_commits_succeeds(warehouse):
    first_writer = Journal(warehouse.root)
    second_writer = Journal(warehouse.root)
    assert first_writer.latest() is second_writer.latest() is None
    first_writer.add({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.add({"by": "second"})
    assert second_writer.latest() == {"by": "first"}


def test_scratch_folder_is_created_under_the_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get(CHECKPOINT_SETTING) in create_scratch_folder(spark, "test").path
    )


def test_scratch_folder_can_only_be_removed_by_its_owner(spark):
    scratch_folder = create_scratch_folder(spark, "test")
    with pytest.raises(PermissionError):
        Folder(spark, scratch_folder.path).remove_temporary()
    assert scratch_folder.matches()
    scratch_folder.remove_temporary()
    assert not scratch_folder.matches()


def test_cluster_requires_a_configured_checkpoint_dir():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_spark)
