"""Queries that publish to the dashboard database."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import DEFAULT_DAYS_BACK
from adtally.operators.conform import create_empty_df
from adtally.operators.records import with_derived_columns
from adtally.plans import DAILY_LOAD_DAY, RUN_TIME
from adtally.plans.loads import store_with_landed_pages
from adtally.sinks.database import Database
from adtally.sources.tables import Tables
from adtally.store.publish import (
    CHAMPION_GROUP_COLUMNS,
    load_and_publish,
    publish,
    read_published_champions,
)
from adtally.store.store import AD_TABLE
from adtally.workspace import stored, new_work_folder


def _create_sqlite_database(spark: SparkSession) -> Database:
    """Create a SQLite database in the shared work directory, which must be on a mounted filesystem."""
    location = urlparse(new_work_folder(spark, "dashboard"))
    if location.scheme not in ("", "file"):
        raise ValueError(
            f"a database file cannot lie on {location.scheme}; pass the database to publish to"
        )
    Path(location.path).mkdir(parents=True)
    return Database.sqlite(f"{location.path}/dashboard.db")


def publish_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Upsert both fact tables and the summary into ``database``, by default a new SQLite file.

    Returns one row per table and month, with the published row count and the resulting database row count.
    """
    tables = Tables(spark, data_dir)
    ad_days = with_derived_columns(tables.read("stored_ad_days"))
    return publish(
        database or _create_sqlite_database(spark),
        ad_days,
        tables.account_days(),
        tables.read("stored_summary"),
    )


def daily_run_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    days_back: int = DEFAULT_DAYS_BACK,
    as_of: date | None = DAILY_LOAD_DAY,
    strict: bool = False,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Seed ``database`` from a new store, run the daily load, and publish only the rows that the load wrote.

    Returns the champions from the database view, each with its count of incrementally published rows.
    """
    tables = Tables(spark, data_dir)
    database = database or _create_sqlite_database(spark)
    with store_with_landed_pages(tables) as (store, landing):
        publish(database, store.ad_days(), store.account_days(), store.summary())
        options = {
            "days_back": days_back,
            "as_of": as_of,
            "strict": strict,
            "run_time": run_time,
        }
        written_by_table = load_and_publish(store, landing, database, **options).written

    group_key = F.struct(*CHAMPION_GROUP_COLUMNS).alias("group")
    sent_counts_df = (
        written_by_table.get(AD_TABLE.name, create_empty_df(spark, AD_TABLE.schema))
        .groupBy(group_key)
        .count()
    )
    champions_df = stored(
        read_published_champions(spark, database, store.ad_table.months())
    )
    joined_df = champions_df.select("*", group_key).join(
        sent_counts_df, "group", "left"
    )
    return joined_df.selectExpr(*champions_df.columns, "nvl(count, 0) AS sent_rows")
