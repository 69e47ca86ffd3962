"""Quarantine for invalid input, stored intact so that it can be repaired and reprocessed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.arrivals import deduplicate_deliveries
from adtally.operators.reports import Report
from adtally.schemas import ENVELOPE_SCHEMA, PAGE_SCHEMA, POSITION_COLUMNS
from adtally.sinks.log import BatchLog


class InvalidInputError(ValueError):
    """Raised in strict mode when a row or page cannot be loaded."""


def raise_if_invalid(report: Report, invalid_df: DataFrame) -> None:
    """Raise :class:`InvalidInputError` with one sample row if there are any invalid rows."""
    sample_rows = invalid_df.select(*POSITION_COLUMNS, "bad_fields").take(1)
    if sample_rows:
        raise InvalidInputError(
            f"the {report.name} report cannot be loaded: {sample_rows[0].asDict()}"
        )


class Quarantine:
    """Storage for each report's invalid rows and unreadable pages, under ``<folder>/<report name>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _log(self, report: Report) -> BatchLog:
        schema = {
            **ENVELOPE_SCHEMA,
            "pos": "int",
            **report.raw,
            "body": "string",
            "bad_fields": "string",
        }
        return BatchLog(self.spark, f"{self.folder}/{report.name}", schema)

    def keep_rows(
        self, report: Report, invalid_df: DataFrame, label: int | None = None
    ) -> None:
        """Quarantine raw rows that have ``bad_fields``. A labelled batch is written only once."""
        # Invalid rows are sparse, so rebalance to avoid writing a tiny file from every task.
        self._log(report).append(invalid_df.hint("rebalance"), label)

    def keep_pages(self, report: Report, unreadable_df: DataFrame) -> None:
        """Quarantine entire pages."""
        self.keep_rows(report, unreadable_df.withColumn("bad_fields", F.lit("body")))

    def validate(self, report: Report, raw_df: DataFrame, strict: bool = False) -> None:
        """Validate raw rows and quarantine the invalid ones or, in strict mode, raise if there are any."""
        invalid_df = report.invalid_rows(raw_df)
        if strict:
            raise_if_invalid(report, invalid_df)
        else:
            self.keep_rows(report, invalid_df)

    def rows(self, report: Report) -> DataFrame:
        """Return the quarantined rows, deduplicated across loads."""
        return deduplicate_deliveries(
            self._log(report).read().where("pos IS NOT NULL").drop("body")
        )

    def pages(self, report: Report) -> DataFrame:
        """Return unreadable pages and pages from incomplete reports, deduplicated."""
        return deduplicate_deliveries(
            self._log(report).read().where("pos IS NULL")
        ).select(*PAGE_SCHEMA)
