"""Replay exported tables as streams to backfill a new streaming job.

Rows are not modified. Splitting them into several micro-batches limits the work lost on failure.
"""

from math import ceil

from pyspark.sql import DataFrame

from adtally.operators.reports import Report
from adtally.schemas import to_ddl
from adtally.sources.landing import Landing
from adtally.sources.tables import SCHEMAS, Tables

DEFAULT_BATCHES = 3

# A scratch copy is read in a single full scan, so Parquet statistics would cost more than they save.
NO_STATISTICS = dict.fromkeys(
    ("parquet.column.statistics.enabled", "parquet.size.statistics.enabled"), False
)


def _rows_per_file(df: DataFrame, batches: int) -> int:
    """Return a per-file row limit that gives every batch one file per core."""
    return max(
        1,
        ceil(df.count() / (batches * df.sparkSession.sparkContext.defaultParallelism)),
    )


def _files_per_batch(num_files: int, batches: int) -> int:
    return max(1, ceil(num_files / batches))


def replay_feed(
    tables: Tables, name: str, scratch: str | None, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Copy a table to ``scratch`` and stream the copy in evenly sized batches.

    Without ``scratch``, stream the table's own directory, whose file count limits the number of batches.
    """
    spark = tables.spark
    schema = to_ddl(SCHEMAS[name])
    path = tables.path(name)
    if scratch:
        df, path = tables.read(name), f"{scratch}/{name}"
        writer = df.write.options(
            **NO_STATISTICS, maxRecordsPerFile=_rows_per_file(df, batches)
        )
        writer.parquet(path, compression="zstd")
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", _files_per_batch(num_files, batches)
    )
    return reader.parquet(path)


def replay_pages(
    pages_df: DataFrame,
    report: Report,
    landing: Landing,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Write archived pages back to the landing zone and read it as a stream."""
    landing.land(report, pages_df, _rows_per_file(pages_df, batches))
    return landing.stream(
        report, _files_per_batch(len(landing.pages(report).inputFiles()), batches)
    )
