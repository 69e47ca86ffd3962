"""Store maintenance: replace the roster, roll back loads, and migrate an account to another store.

An operation interrupted at any point can be completed by rerunning it.
"""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.files import Folder
from adtally.functions.dates import (
    DateWindow,
    collect_distinct_dates,
    is_in_dates,
    utc_date,
    utc_now,
)
from adtally.operators.arrivals import get_latest_records
from adtally.operators.conform import conform_to_schema
from adtally.operators.creators import Roster
from adtally.operators.records import account_records, ad_records, with_derived_columns
from adtally.operators.reports import ACCOUNT_REPORT, AD_REPORT
from adtally.sinks.table import Table
from adtally.store.store import Store
from adtally.workspace import run_concurrently, stored


class LoadHistory(NamedTuple):
    """A store's source data: the raw rows of all its loads, and the exported rows it was initialized with."""

    ad_feed: DataFrame
    account_feed: DataFrame
    ad_days: DataFrame
    account_days: DataFrame


def replace_roster(
    store: Store, roster: Roster, run_time: datetime | None = None
) -> DataFrame:
    """Replace the store's roster, then retag and return the rows whose creators change.

    Only their tags and ``updated_at`` change, and no other rows are written.
    """
    store.keep_roster(roster)
    ads_df = store.ad_table.read().withColumn(
        "credited", F.struct("creator_1", "creator_2")
    )
    changed_df = roster.tag(ads_df).where("credited != struct(creator_1, creator_2)")
    return store.ad_table.append(
        changed_df.withColumn("updated_at", F.lit(run_time or utc_now())), checked=True
    )


def revoke_loads(
    store: Store,
    fetch_window: DateWindow,
    history: LoadHistory,
    run_time: datetime | None = None,
) -> DataFrame:
    """Roll back data fetched within ``fetch_window`` (UTC dates), and return the affected ad rows as they were before.

    In both fact tables, each affected row keeps its id and reverts to its latest non-revoked version in ``history``,
    or is deleted if there is none. Later loads are kept. Months left without ad rows are dropped from the summary.
    """
    run_time, roster = run_time or utc_now(), store.roster()
    is_revoked = F.col("run_id").isNotNull() & utc_date("fetched_at").between(
        fetch_window.first, fetch_window.last
    )
    ads_df = AD_REPORT.valid_rows(history.ad_feed)
    accounts_df = ACCOUNT_REPORT.valid_rows(history.account_feed)
    revoked_ads_df = store.ad_table.read().where(is_revoked)
    revoked_accounts_df = store.account_table.read().where(is_revoked)

    def restore(
        table: Table,
        revoked_df: DataFrame,
        feed_df: DataFrame,
        build_records: Callable,
        export_df: DataFrame,
    ) -> None:
        key_columns = list(table.spec.key)
        schema = table.spec.schema
        immutable_columns = [name for name in ("id", "created_at") if name in schema]
        keys_df = stored(revoked_df.select(*key_columns, *immutable_columns), scratch)
        affected_dates = collect_distinct_dates(keys_df, "date_start")
        if not affected_dates:
            return
        # The date is part of the key, so history for other dates can be filtered out before any shuffle.
        date_filter = is_in_dates("date_start", affected_dates)
        candidates_df = build_records(
            feed_df.where(date_filter & ~is_revoked).join(
                keys_df, key_columns, "left_semi"
            )
        )
        feed_versions_df, export_versions_df = (
            conform_to_schema(df, schema).drop(*immutable_columns)
            for df in (candidates_df, export_df)
        )
        restored_df = get_latest_records(
            feed_versions_df.union(export_versions_df.where(date_filter)).join(
                keys_df, key_columns
            ),
            key_columns,
        )
        restored_df = conform_to_schema(
            restored_df.withColumn("updated_at", F.lit(run_time)), schema
        )
        table.rewrite(
            lambda df: df.where(~is_revoked).union(restored_df),
            affected_dates,
            checked=True,
        )

    exported_ads_df = with_derived_columns(history.ad_days, roster)
    with Folder(store.spark, store.root).temporary_child() as scratch:
        revoked_ad_dates, *_ = run_concurrently(
            store.spark,
            lambda: collect_distinct_dates(ads_df.where(is_revoked), "date_start"),
            lambda: restore(
                store.ad_table,
                revoked_ads_df,
                ads_df,
                partial(ad_records, roster=roster),
                exported_ads_df,
            ),
            lambda: restore(
                store.account_table,
                revoked_accounts_df,
                accounts_df,
                account_records,
                history.account_days,
            ),
        )
    _refresh_after_removal(store, {day[:7] for day in revoked_ad_dates}, run_time)
    return revoked_ads_df


def hand_over(
    store: Store, account: str, new_root: str, run_time: datetime | None = None
) -> Store:
    """Move the facts whose ``account_id`` is ``account``, unchanged, to the store at ``new_root``. Return that store.

    The rows and the roster are written to the target before the rows are deleted from the source. Both summaries
    are then refreshed, and months left without ad rows are dropped from the source summary.
    """
    target = Store(store.spark, new_root, store.grain)
    account_filter = F.col("account_id").eqNullSafe(account)
    if account is None or target.root == store.root:
        raise ValueError("a hand-over needs an account and another store")
    target.set_up(roster=store.roster())

    def move_rows(source_table: Table, target_table: Table) -> None:
        if affected_dates := collect_distinct_dates(
            target_table.append(source_table.read().where(account_filter)), "date_start"
        ):
            source_table.rewrite(
                lambda df: df.where(~account_filter), affected_dates, checked=True
            )

    run_concurrently(
        store.spark,
        lambda: move_rows(store.ad_table, target.ad_table),
        lambda: move_rows(store.account_table, target.account_table),
    )
    run_concurrently(
        store.spark,
        lambda: _refresh_after_removal(store, target.ad_table.months(), run_time),
        lambda: target.refresh_summary(run_time),
    )
    return target


def _refresh_after_removal(
    store: Store, months_with_removals: Iterable[str], run_time: datetime | None
) -> None:
    if empty_months := set(months_with_removals) - store.ad_table.months():
        store.summary_table.rewrite(
            lambda df: df.where(~F.col("month_year").isin(empty_months)), checked=True
        )
    store.refresh_summary(run_time)
