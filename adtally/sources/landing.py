"""The landing zone: response pages stored as JSON Lines, with their raw bodies unmodified."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.files import Folder
from adtally.functions.dates import DateWindow
from adtally.functions.parsing import parse_date
from adtally.operators.pages import (
    flatten,
    get_unreadable_pages,
    with_day_range,
    deduplicate_pages,
)
from adtally.operators.reports import Report
from adtally.schemas import PAGE_SCHEMA, PAGE_KEY, to_ddl
from adtally.sinks.quarantine import Quarantine
from adtally.workspace import run_concurrently, stored

# Ordering by arrival needs the microseconds that Spark's default format drops. A line that is not a page
# envelope indicates a corrupt file rather than a bad response, so the read fails fast.
JSON_LINES_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}
LINE_SCHEMA = {"first_day": "date", "last_day": "date", **PAGE_SCHEMA}

UNDATED_PARTITION = "week=unknown"


class Landing:
    """Storage for each report's pages under ``<folder>/<report name>``, one envelope with its ``body`` per line.

    :meth:`land` records each page's date range and partitions by its last date, as ``week=<Monday>``. Reading
    a date window skips only pages that fall entirely outside it. Pages with any unknown dates are always
    read, as are files that other programs write directly to the report's folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def land(
        self, report: Report, pages_df: DataFrame, pages_per_file: int = 0
    ) -> None:
        """Append pages as new files, with at most ``pages_per_file`` per file if that is positive."""
        week = F.expr("nvl(string(last_day - weekday(last_day)), 'unknown')")
        writer = (
            with_day_range(pages_df.select(*PAGE_SCHEMA))
            .withColumn("week", week)
            .write.partitionBy("week")
        )
        writer.options(**JSON_LINES_OPTIONS, maxRecordsPerFile=pages_per_file).mode(
            "append"
        ).json(self._of(report).path)

    def pages(
        self,
        report: Report,
        account_id: str | None = None,
        window: DateWindow | None = None,
    ) -> DataFrame:
        """Read landed pages, including duplicates, optionally filtered by account or possible overlap with ``window``."""
        folder = self._of(report)
        if window is None:
            return self._read([folder.path], account_id)
        first_week = f"week={window.first - timedelta(days=window.first.weekday())}"
        names = (
            name
            for name in folder.find("[!_.]*")
            if not name.startswith("week=") or name >= first_week
        )
        overlap_condition = (
            f"first_day <= DATE'{window.last}' AND last_day >= DATE'{window.first}'"
        )
        return self._read(
            [f"{folder.path}/{name}" for name in names],
            account_id,
            f"last_day IS NULL OR {overlap_condition}",
        )

    def stream(self, report: Report, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of pages that picks up new files as they land."""
        reader = self.spark.readStream.schema(to_ddl(PAGE_SCHEMA)).options(
            **JSON_LINES_OPTIONS, recursiveFileLookup=True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.json(self._of(report).path)

    def scan(
        self,
        report: Report,
        quarantine: Quarantine,
        account_id: str | None = None,
        window: DateWindow | None = None,
    ) -> DataFrame:
        """Return the raw, unvalidated rows of all readable pages, and quarantine the unreadable pages.

        Pages are deduplicated. Duplicates are detected from the envelopes, so as long as there are few, the
        other page bodies are not shuffled. ``window`` filters rows by ``date_start``.
        """
        pages_df = self.pages(report, account_id, window)
        folder = self._of(report)
        undated_names = (
            name
            for name in folder.find("[!_.]*")
            if name == UNDATED_PARTITION or not name.startswith("week=")
        )
        undated_pages_df = self._read(
            [f"{folder.path}/{name}" for name in undated_names], account_id
        )
        duplicate_keys_df, _ = run_concurrently(
            self.spark,
            lambda: stored(
                pages_df.groupBy(*PAGE_KEY).count().where("count > 1").drop("count")
            ),
            lambda: quarantine.keep_pages(
                report, get_unreadable_pages(undated_pages_df)
            ),
        )
        raw_df = flatten(deduplicate_pages(pages_df, duplicate_keys_df), report)
        return (
            raw_df
            if window is None
            else raw_df.where(window.holds(parse_date("date_start")))
        )

    def _of(self, report: Report) -> Folder:
        Folder(self.spark, f"{self.folder}/{report.name}/{UNDATED_PARTITION}").create()
        return Folder(self.spark, f"{self.folder}/{report.name}")

    def _read(
        self, paths: list[str], account_id: str | None, condition: str = "true"
    ) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(LINE_SCHEMA)).options(
            **JSON_LINES_OPTIONS, recursiveFileLookup=True
        )
        pages_df = reader.json(paths).where(condition).select(*PAGE_SCHEMA)
        return (
            pages_df
            if account_id is None
            else pages_df.where(pages_df["request_account_id"] == account_id)
        )
