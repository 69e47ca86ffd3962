"""Spark utilities for working folders, materializing intermediate results and running jobs concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from adtally.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="adtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for output that outlives the job."""
    return f"{get_shared_folder(spark)}/adtally/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder under the shared folder, deleted on exit."""
    return Folder(spark, f"{get_shared_folder(spark)}/adtally").temporary_child()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet under ``folder`` (default: the shared folder) and read it back.

    Like a checkpoint, the result survives executor loss. Unlike a checkpoint, it supports column pruning and
    gives Spark size statistics for planning broadcast joins.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_work_folder(spark, "table")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_SETTING, "4m")
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle.

    Returns their results in order. Waits for all jobs to finish before raising the first failure.
    Each job inherits the caller's job group, so cancelling the caller cancels it too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
