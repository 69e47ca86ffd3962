"""Read exported input tables from a directory with one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from adtally import schemas
from adtally.functions.dates import month_key_sql, with_month
from adtally.functions.literals import file_table_sql
from adtally.operators.creators import Roster
from adtally.operators.reports import ACCOUNT_REPORT, AD_REPORT

SCHEMAS = {
    "ad_feed": schemas.AD_FEED_SCHEMA,
    "account_feed": schemas.ACCOUNT_FEED_SCHEMA,
    "ad_pages": schemas.PAGE_SCHEMA,
    "account_pages": schemas.PAGE_SCHEMA,
    "load_runs": schemas.LOAD_RUN_SCHEMA,
    "stored_ad_days": schemas.EXPORTED_AD_DAY_SCHEMA,
    "stored_account_days": schemas.EXPORTED_ACCOUNT_DAY_SCHEMA,
    "stored_summary": schemas.SUMMARY_SCHEMA,
    "creator_roster": schemas.ROSTER_SCHEMA,
}
STORED_TABLES = ("stored_ad_days", "stored_account_days", "stored_summary")


class Tables:
    """Reader for the tables in :data:`SCHEMAS`, each located at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an exported table with its declared schema."""
        return self.spark.read.schema(schemas.to_ddl(SCHEMAS[name])).parquet(
            self.path(name)
        )

    def stored(self, *names: str) -> dict[str, DataFrame]:
        """Read the named :data:`STORED_TABLES` (default all) as keyword arguments for ``Store.set_up``."""
        return {
            name.removeprefix("stored_"): self.read(name)
            for name in names or STORED_TABLES
        }

    def ad_days(self) -> DataFrame:
        """Read the stored ad facts and add the month key."""
        return with_month(self.read("stored_ad_days"))

    def live_ad_days(self) -> str:
        """Return :meth:`ad_days` as a SQL subquery for views, which lists the table's files again on each use."""
        table_sql = file_table_sql(self.path("stored_ad_days"))
        return f"(SELECT *, {month_key_sql()} AS month_year FROM {table_sql})"

    def account_days(self) -> DataFrame:
        """Read the stored account facts and add the month key."""
        return with_month(self.read("stored_account_days"))

    def ad_rows(self) -> DataFrame:
        """Return the valid rows of the ad feed with typed columns."""
        return AD_REPORT.valid_rows(self.read("ad_feed"))

    def account_rows(self) -> DataFrame:
        """Return the valid rows of the account feed with typed columns."""
        return ACCOUNT_REPORT.valid_rows(self.read("account_feed"))

    def roster(self) -> Roster:
        """Read the creator roster."""
        return Roster(self.read("creator_roster"))
