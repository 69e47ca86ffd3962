"""Queries that initialize a store from the exported tables, run a load, and return the written data."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import DEFAULT_DAYS_BACK, DateWindow
from adtally.operators.creators import Roster
from adtally.operators.reports import ACCOUNT_REPORT, AD_REPORT, REPORTS, Report
from adtally.plans import BULK_GRAIN, DAILY_LOAD_DAY, LAST_LANDED_DAY, RUN_TIME
from adtally.sources.landing import Landing
from adtally.sources.tables import STORED_TABLES, Tables
from adtally.store.load import Load, load_landed
from adtally.store.store import Store
from adtally.store.views import register_temp_views
from adtally.workspace import cached, scratch_folder, run_concurrently, new_work_folder


def create_store(
    tables: Tables, roster: Roster | None = None, exports: Sequence[str] = STORED_TABLES
) -> Store:
    """Create a store seeded from the given table exports."""
    store = Store(tables.spark, new_work_folder(tables.spark, "store"), BULK_GRAIN)
    store.set_up(**tables.stored(*exports), roster=roster)
    return store


def create_loaded_store(
    tables: Tables,
    reports: Sequence[Report],
    exports: Sequence[str] = STORED_TABLES,
    **options,
) -> Store:
    """Create a store and merge in the full feeds of ``reports``. Validation runs concurrently with store setup."""
    spark = tables.spark
    roster = tables.roster() if AD_REPORT in reports else None
    load = Load(
        Store(spark, new_work_folder(spark, "store"), BULK_GRAIN), roster, **options
    )
    with ExitStack() as stack:
        feeds = (
            load.screen(report, tables.read(f"{report.name}_feed"))
            for report in reports
        )
        validated_feeds = [stack.enter_context(cached(feed)) for feed in feeds]
        set_up = partial(load.store.set_up, **tables.stored(*exports), roster=roster)
        run_concurrently(spark, set_up, *(feed.count for feed in validated_feeds))
        run_concurrently(
            spark,
            *(
                partial(load.merge, report, feed)
                for report, feed in zip(reports, validated_feeds)
            ),
        )
    return load.store


@contextmanager
def store_with_landed_pages(tables: Tables) -> Iterator[tuple[Store, Landing]]:
    """Yield a new store with its roster, and a landing zone of archived JSON pages that is removed on exit."""
    with scratch_folder(tables.spark) as scratch_dir:
        landing = Landing(tables.spark, scratch_dir)
        landing_tasks = (
            partial(landing.land, report, tables.read(f"{report.name}_pages"))
            for report in REPORTS
        )
        store, *_ = run_concurrently(
            tables.spark, lambda: create_store(tables, tables.roster()), *landing_tasks
        )
        yield store, landing


def set_up_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store from the exported rows, register its SQL views, and return the ad table."""
    tables = Tables(spark, data_dir)
    store = create_store(tables, tables.roster())
    register_temp_views(store)
    return store.ad_days()


def load_ad_days(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the full ad feed into the ad table and return that table."""
    tables = Tables(spark, data_dir)
    return create_loaded_store(
        tables, [AD_REPORT], ["stored_ad_days"], strict=strict, run_time=run_time
    ).ad_days()


def load_account_days(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the full account feed into the account table and return that table."""
    tables = Tables(spark, data_dir)
    store = create_loaded_store(
        tables,
        [ACCOUNT_REPORT],
        ["stored_account_days"],
        strict=strict,
        run_time=run_time,
    )
    return store.account_days()


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert recomputed metrics into the summary without loading new data, and return the summary.

    The fact tables are not modified, so they are read directly from the exports.
    """
    tables = Tables(spark, data_dir)
    store = create_store(tables, exports=["stored_summary"])
    store.summarize(tables.ad_days(), tables.account_days(), run_time)
    return store.summary()


def daily_load(
    spark: SparkSession,
    data_dir: str,
    days_back: int = DEFAULT_DAYS_BACK,
    as_of: date | None = DAILY_LOAD_DAY,
    account: str | None = None,
    strict: bool = False,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the scheduled load on the archived pages, landed as JSON files, and return the summary."""
    with store_with_landed_pages(Tables(spark, data_dir)) as (store, landing):
        load_landed(
            store,
            landing,
            days_back=days_back,
            as_of=as_of,
            account=account,
            strict=strict,
            run_time=run_time,
        )
    return store.summary().drop("id")


def backfill_load(
    spark: SparkSession,
    data_dir: str,
    days_back: int = 120,
    as_of: date | None = LAST_LANDED_DAY,
    strict: bool = False,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill both feeds over a long window to pick up restatements daily loads missed, and return the summary."""
    tables = Tables(spark, data_dir)
    roster = tables.roster()
    store = create_store(tables, roster)
    load = Load(store, roster, DateWindow.lookback(days_back, as_of), strict, run_time)
    load.run(tables.read("ad_feed"), tables.read("account_feed"))
    return store.summary().drop("id")


def incremental_summary_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load both feeds, refresh only the affected months, and return the summary with a ``refreshed`` flag."""
    tables = Tables(spark, data_dir)
    store = create_store(tables)
    result = Load(store, run_time=run_time).run(
        tables.read("ad_feed"), tables.read("account_feed"), incremental=True
    )
    is_refreshed = F.col("month_year").isin(
        store.ad_table.months().intersection(result.months)
    )
    return (
        store.summary().drop("id", "updated_at").withColumn("refreshed", is_refreshed)
    )


def resume_stopped_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Interrupt a load after its first write, rerun it from persisted state only, and return the control totals."""
    tables = Tables(spark, data_dir)
    roster = tables.roster()
    interrupted_store = create_store(tables, roster)
    Load(interrupted_store, roster, run_time=run_time).ads(tables.read("ad_feed"))

    reopened_store = Store(spark, interrupted_store.root)
    Load(reopened_store, roster, run_time=run_time).run(
        tables.read("ad_feed"), tables.read("account_feed")
    )
    return reopened_store.control_totals()
