"""Maintenance operations and ad hoc queries on a store initialized from the exported tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import DateWindow, collect_distinct_dates
from adtally.functions.sums import sum_columns_or_zero
from adtally.operators.creators import Roster
from adtally.operators.reports import REPORTS
from adtally.plans import RUN_TIME
from adtally.plans.loads import create_loaded_store, create_store
from adtally.schemas import AD_KEY, SUMMARY_MEASURES_SCHEMA
from adtally.sources.tables import Tables
from adtally.store.load import Load
from adtally.store.store import Store
from adtally.store.upkeep import LoadHistory, hand_over, replace_roster, revoke_loads
from adtally.store.views import SqlReader
from adtally.workspace import stored, new_work_folder

# Example analyst query: totals, ad counts relative to the 5.5 ROAS threshold, and champions per account and month.
ACCOUNT_ROAS_SQL = """
    SELECT month_year, account_id,
        CAST(sum(spend) AS DECIMAL(18, 2)) AS spend,
        CAST(sum(purchase_value) AS DECIMAL(18, 2)) AS purchase_value,
        double(safe_divide(sum(purchase_value), sum(spend))) AS roas,
        count_if(ad_return > 5.5) AS ads_above,
        count_if(ad_return = 5.5) AS ads_at,
        count_if(ad_return IS NULL AND champion_spend IS NULL) AS ads_undefined,
        count(champion_spend) AS champions,
        CAST(nvl(sum(champion_spend), 0) AS DECIMAL(18, 2)) AS champion_spend
    FROM (
        SELECT month_year, account_id, sum(spend) AS spend, sum(purchase_value) AS purchase_value,
            safe_divide(sum(purchase_value), sum(spend)) AS ad_return, NULL AS champion_spend
        FROM ad_days
        GROUP BY month_year, account_id, ad_id
        UNION ALL
        SELECT month_year, account_id, NULL, NULL, NULL, spend FROM champion_ads
    )
    GROUP BY month_year, account_id
"""


def retag_creators(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Seed a store with each creator's first alias, retag with the full roster, then load using the stored roster.

    Returns the total, loaded and retagged ad row counts per month and creator pair.
    """
    tables = Tables(spark, data_dir)
    by_creator = tables.read("creator_roster").groupBy(
        F.expr("nvl(creator, alias) AS creator")
    )
    first_aliases_df = by_creator.agg(
        F.min("priority").alias("priority"),
        F.min_by("alias", "priority").alias("alias"),
    )
    store = create_store(tables, Roster(first_aliases_df), ["stored_ad_days"])
    retagged_df = replace_roster(store, tables.roster(), run_time).selectExpr(
        "id", "true AS retagged"
    )

    reopened_store = Store(spark, store.root)
    Load(reopened_store, run_time=run_time).ads(tables.read("ad_feed"))
    return (
        reopened_store.ad_table.read()
        .join(retagged_df, "id", "left")
        .groupBy("month_year", "creator_1", "creator_2")
        .agg(
            F.expr("count(*) AS ad_rows"),
            F.expr("count(run_id) AS loaded_rows"),
            F.expr("count_if(retagged AND run_id IS NULL) AS retagged_rows"),
            *sum_columns_or_zero("spend"),
        )
    )


def roll_back_loads(
    spark: SparkSession,
    data_dir: str,
    fetched: DateWindow = DateWindow(date(2025, 4, 1), date(2025, 4, 7)),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load both feeds, roll back fetches in the ``fetched`` window, and return each affected ad row's outcome."""
    tables = Tables(spark, data_dir)
    store = create_loaded_store(tables, REPORTS, run_time=run_time)
    history = LoadHistory(
        *map(
            tables.read,
            ("ad_feed", "account_feed", "stored_ad_days", "stored_account_days"),
        )
    )
    before_df = revoke_loads(store, fetched, history, run_time)
    before_df = stored(
        before_df.selectExpr(
            *AD_KEY, "spend AS revoked_spend", "purchase_value AS revoked_value"
        )
    )
    after_df = store.ad_table.read_days(collect_distinct_dates(before_df, "date_start"))
    after_df = after_df.withColumn(
        "origin", F.expr("if(run_id IS NULL, 'stored', 'earlier_fetch')")
    )
    return before_df.join(after_df, list(AD_KEY), "left").selectExpr(
        *AD_KEY,
        "nvl(origin, 'removed') AS outcome",
        "revoked_spend",
        "revoked_value",
        "fetched_at",
        "spend",
        "purchase_value",
    )


def hand_over_account(
    spark: SparkSession,
    data_dir: str,
    account: str = "act_3900000017",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Migrate an account to a dedicated store, and return both stores' summaries with fact row counts."""
    tables = Tables(spark, data_dir)
    source_store = create_store(tables, tables.roster())
    target_store = hand_over(
        source_store, account, new_work_folder(spark, "store"), run_time
    )

    def summarize_store(label: str, store: Store) -> DataFrame:
        ad_counts_df = (
            store.ad_days().groupBy("month_year").agg(F.expr("count(*) AS ad_rows"))
        )
        account_counts_df = (
            store.account_days()
            .groupBy("month_year")
            .agg(F.expr("count(*) AS account_rows"))
        )
        summary_df = (
            store.summary()
            .join(ad_counts_df, "month_year", "left")
            .join(account_counts_df, "month_year", "left")
        )
        count_exprs = (
            "nvl(ad_rows, 0) AS ad_rows",
            "nvl(account_rows, 0) AS account_rows",
        )
        return summary_df.selectExpr(
            f"'{label}' AS store", "month_year", *count_exprs, *SUMMARY_MEASURES_SCHEMA
        )

    return summarize_store("remaining", source_store).union(
        summarize_store("moved", target_store)
    )


def sql_over_store(
    spark: SparkSession,
    data_dir: str,
    statement: str = ACCOUNT_ROAS_SQL,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Open a SQL reader on a store, load the ad feed through a separate writer, then execute ``statement``."""
    tables = Tables(spark, data_dir)
    store = create_store(tables, tables.roster())
    reader = SqlReader(store)
    Load(Store(spark, store.root), run_time=run_time).ads(tables.read("ad_feed"))
    return reader.sql(statement)
