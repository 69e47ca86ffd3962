"""An append-only Parquet log that writes each labelled batch exactly once."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from adtally.files import Folder
from adtally.operators.conform import conform_to_schema, create_empty_df
from adtally.schemas import Schema, to_ddl


class BatchLog:
    """A log of batches stored in ``<folder>/batch=<label>``, readable by any Parquet reader.

    Each batch is written to a hidden staging folder and renamed on completion, so partial writes are never
    visible. The file system must support atomic folder renames, as HDFS and POSIX systems do.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: Schema):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.schema = schema

    def append(self, df: DataFrame, label: int | str | None = None) -> None:
        """Append the rows unless a batch with this label exists. Without a label, always write a new batch."""
        attempt_id = uuid.uuid4().hex
        batch_dir = f"batch={attempt_id if label is None else label}"
        staging_dir = f"_drafts/{attempt_id}"
        if not self.folder.has(batch_dir):
            conform_to_schema(df, self.schema).write.parquet(
                f"{self.folder.path}/{staging_dir}"
            )
            self.folder.publish(staging_dir, batch_dir)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        if not self.folder.has(""):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(self.folder.path)
            .select(*self.schema)
        )
