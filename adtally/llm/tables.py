"""Helpers for reading the corpus tables and choosing task counts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``.

    Rows are large, so this also sets the session's Arrow batch size limit if none is configured.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "8m")
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased as ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with columns that an operator adds."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, plus one byte per row."""
    return docs.selectExpr("sum(nvl(octet_length(text), 0) + 1)").first()[0] or 0


def compute_num_tasks(docs: DataFrame, total_size: int, size_per_task: int) -> int:
    """Return the task count for ``total_size`` at ``size_per_task``, with the default parallelism as a minimum."""
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / size_per_task),
    )
