"""Tests for scratch, output and checkpoint locations in local mode and on a cluster."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tabwright.storage import (
    checkpoint,
    exists,
    resolve_output_folder,
    get_scratch_folder,
    temporary_checkpoints,
)


def create_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def checkpoint_path(df) -> str:
    return df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = create_mock_session("yarn", "hdfs://scratch/shared/")
    assert get_scratch_folder(session) == "hdfs://scratch/shared"
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs://scratch/shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(create_mock_session(master, None))


def test_local_mode_falls_back_to_temp_folder(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_scratch_folder(create_mock_session("local[2]", None)).startswith(
        str(tmp_path)
    )


def test_default_output_folder_is_unique_per_run_and_resumable(spark):
    folder = resolve_output_folder(spark, None, "job")
    assert folder.startswith(f"{get_scratch_folder(spark)}/job-")
    assert folder != resolve_output_folder(spark, None, "job")
    assert folder == resolve_output_folder(spark, folder, "job")


def test_output_folder_with_unrelated_files_is_rejected(spark, tmp_path):
    (tmp_path / "train.csv").write_text("somebody's data")
    with pytest.raises(FileExistsError):
        resolve_output_folder(spark, str(tmp_path), "job")
    assert resolve_output_folder(spark, f"{tmp_path}/new/", "job") == f"{tmp_path}/new"
    (tmp_path / "new" / "result").mkdir()
    assert resolve_output_folder(spark, f"{tmp_path}/new", "job") == f"{tmp_path}/new"


def test_checkpoints_are_written_to_scratch_folder(spark):
    assert get_scratch_folder(spark) in checkpoint_path(checkpoint(spark.range(3)))


def test_only_temporary_checkpoints_are_deleted_on_error(spark):
    with pytest.raises(
        InterruptedError
    ), temporary_checkpoints() as create_temp_checkpoint:
        temporary_df = create_temp_checkpoint(spark.range(3))
        durable_df = checkpoint(temporary_df.where("id > 0"))
        assert exists(spark, checkpoint_path(temporary_df))
        raise InterruptedError
    assert not exists(spark, checkpoint_path(temporary_df))
    assert durable_df.count() == 2
