"""Parse landed pages into typed ad rows and archive each row exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import collect_distinct_dates, utc_date
from adtally.operators.pages import flatten, deduplicate_pages
from adtally.operators.reports import AD_REPORT, get_valid_rows, rejected
from adtally.schemas import (
    ARRIVAL_SCHEMA,
    MEASURES_SCHEMA,
    PAGE_KEY,
    PERIOD_SCHEMA,
    POSITION_COLUMNS,
    RATE_TYPE,
    Schema,
)
from adtally.sinks.log import BatchLog
from adtally.sinks.quarantine import Quarantine
from adtally.sinks.table import Table, TableSpec
from adtally.streaming.job import StreamJob
from adtally.workspace import cached, run_concurrently

ARCHIVE_SCHEMA: Schema = {
    **{name: ARRIVAL_SCHEMA[name] for name in (*POSITION_COLUMNS, "fetched_at")},
    "ad_id": "string",
    "account_id": "string",
    **PERIOD_SCHEMA,
    **MEASURES_SCHEMA,
    "outbound_ctr": RATE_TYPE,
}
SEEN_PAGES_TABLE = TableSpec(
    "seen_pages",
    {
        "run_id": "bigint",
        "page": "int",
        "first_batch": "bigint",
        "fetch_date": "date",
        "month_year": "string",
    },
    key=PAGE_KEY,
    dated_by="fetch_date",
)


class PageArchiver(StreamJob):
    """Appends the valid rows of new pages to ``archive`` and the rejected rows to ``quarantine``.

    A page can be redelivered at any time, so the job records the batch in which each page first appeared
    and drops duplicates before parsing. A duplicate has the same fetch time as the original, so the lookup only
    reads the batch's fetch dates. Spark's built-in streaming deduplication would keep every page in its state store.
    """

    def __init__(self, spark: SparkSession, folder: str, grain: str = "day"):
        super().__init__(spark, folder)
        self.archive = BatchLog(spark, f"{self.folder}/archive", ARCHIVE_SCHEMA)
        self.quarantine = Quarantine(spark, f"{self.folder}/quarantine")
        self._seen = Table(spark, self.folder, SEEN_PAGES_TABLE, grain)

    def prepare(self, ad_pages: DataFrame) -> DataFrame:
        return ad_pages.withColumn("fetch_date", utc_date("fetched_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy(*PAGE_KEY, "fetch_date").count()
        ) as page_counts_df:
            dates = collect_distinct_dates(page_counts_df, "fetch_date")
            if not dates:
                return
            seen_df = self._seen.read_days(dates).where(f"first_batch < {batch_id:d}")
            unseen_df = page_counts_df.join(
                seen_df, list(PAGE_KEY), "left_anti"
            ).withColumn("first_batch", F.lit(batch_id))
            new_pages_df = batch_df.join(unseen_df, list(PAGE_KEY), "left_semi")
            new_pages_df = deduplicate_pages(
                new_pages_df, page_counts_df.where("count > 1")
            )
            with cached(
                AD_REPORT.screen(flatten(new_pages_df, AD_REPORT, keep_unreadable=True))
            ) as parsed_df:
                run_concurrently(
                    self.spark,
                    lambda: self.archive.append(get_valid_rows(parsed_df), batch_id),
                    lambda: self.quarantine.keep_rows(
                        AD_REPORT, rejected(parsed_df), batch_id
                    ),
                    lambda: self._seen.append(unseen_df, batch_id, checked=True),
                )
