"""Tests for work folders, DataFrame caching and concurrent job execution."""

from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

from adtally.files import Folder
from adtally.workspace import (
    SHARED_FOLDER_SETTING,
    cached,
    get_shared_folder,
    run_concurrently,
    new_work_folder,
)


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    return Mock(
        conf=settings, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_new_work_folder_returns_unique_path_under_shared_folder():
    session = mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first_path = new_work_folder(session, "store")
    second_path = new_work_folder(session, "store")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/adtally/store-"
    )


def test_get_shared_folder_raises_on_cluster_when_not_configured():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_cluster_session({}))


def test_temporary_child_removes_only_temp_folder_on_error(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(InterruptedError), Folder(
        spark, tmp_path
    ).temporary_child() as temp_folder:
        Path(temp_folder, "part").touch()
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_cached_unpersists_dataframe_on_exit(spark):
    with cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk


def test_jobs_run_concurrently_and_inherit_job_group(spark):
    barrier = Barrier(2, timeout=30)
    sc = spark.sparkContext

    def get_job_group_id():
        barrier.wait()
        return sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, get_job_group_id, get_job_group_id) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
