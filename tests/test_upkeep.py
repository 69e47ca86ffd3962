"""Tests for store maintenance: retagging, load rollback and account migration, including crash recovery."""

from datetime import date

import pytest

from adtally.functions.dates import DateWindow
from adtally.operators.creators import Roster
from adtally.plans import sql
from adtally.plans.upkeep import hand_over_account
from adtally.schemas import (
    ACCOUNT_FEED_SCHEMA,
    AD_FEED_SCHEMA,
    EXPORTED_ACCOUNT_DAY_SCHEMA,
    EXPORTED_AD_DAY_SCHEMA,
    ROSTER_SCHEMA,
    SUMMARY_SCHEMA,
)
from adtally.store.load import Load
from adtally.store.store import Store
from adtally.store.upkeep import LoadHistory, hand_over, replace_roster, revoke_loads
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    make_df,
    assign_positions,
    make_raw_row,
    sql_settings,
    crash_before_write,
    make_stored_row,
    values,
)

TABLES = ["ad_days", "account_days", "monthly_summary"]


def make_roster(spark, *aliases):
    return Roster(
        make_df(
            spark,
            ROSTER_SCHEMA,
            [
                {"priority": priority, "alias": alias}
                for priority, alias in enumerate(aliases)
            ],
        )
    )


def make_exported_dfs(spark, *rows):
    return make_df(spark, EXPORTED_AD_DAY_SCHEMA, rows), make_df(
        spark, EXPORTED_ACCOUNT_DAY_SCHEMA, rows
    )


def test_roster_is_persisted_and_replacement_retags_only_affected_rows(spark, tmp_path):
    feed_df = make_df(
        spark,
        AD_FEED_SCHEMA,
        assign_positions(
            make_raw_row(adset_name="Otto"),
            make_raw_row(ad_id="B", adset_name="Ida & Otto"),
        ),
    )
    Load(Store(spark, tmp_path), make_roster(spark, "Otto")).ads(feed_df)
    store = Store(spark, tmp_path)
    Load(store, run_time=at("2025-06-01")).ads(feed_df)
    original_df = store.ad_days()
    assert values(original_df, "creator_1") == ["Otto", "Otto"]

    assert values(
        replace_roster(store, make_roster(spark, "Ida", "Otto"), at("2030-06-01")),
        "ad_id",
    ) == ["B"]
    updated_columns = ("creator_1", "creator_2", "updated_at")
    assert_same_rows(
        store.ad_days().drop(*updated_columns).collect(),
        original_df.drop(*updated_columns).collect(),
    )
    assert values(store.ad_days(), *updated_columns[:2], "year(updated_at)") == [
        ("Ida", "Otto", 2030),
        ("Otto", None, 2025),
    ]

    versions = store.ad_table.version(), store.roster_table.version()
    replace_roster(store, make_roster(spark, "Ida", "Otto"))
    assert (store.ad_table.version(), store.roster_table.version()) == versions


@pytest.mark.parametrize("table", TABLES)
def test_rollback_restores_latest_remaining_row_version(spark, tmp_path, table):
    fetches = [
        ("01-01", 1),
        ("01-01", 2),
        ("01-02", 2),
        ("01-03", 2),
        ("01-03", 3),
        ("02-01", 2),
    ]
    rows = assign_positions(
        *(
            make_raw_row(
                f"2025-{day}",
                fetched_at=f"2025-03-0{n}T23:59",
                spend=str(n),
                reach=str(n),
            )
            for day, n in fetches
        )
    )
    exported_rows = (
        make_stored_row(day, spend=9, reach=9, fetched_at="2025-03-02")
        for day in ("2025-01-02", "2025-01-04")
    )
    history = LoadHistory(
        make_df(spark, AD_FEED_SCHEMA, rows),
        make_df(spark, ACCOUNT_FEED_SCHEMA, rows),
        *make_exported_dfs(spark, *exported_rows),
    )
    store = Store(spark, tmp_path)
    rollback_window = DateWindow(date(2025, 3, 2), date(2025, 3, 2))
    store.set_up(history.ad_days, history.account_days)
    Load(store).run(history.ad_feed, history.account_feed)
    immutable_values = store.ad_days(["2025-01"]).select("id", "created_at").collect()

    with crash_before_write(table), pytest.raises(Stop):
        revoke_loads(store, rollback_window, history)
    revoke_loads(Store(spark, tmp_path), rollback_window, history)
    expected = [(1, 1), (2, 9), (3, 3), (4, 9)]
    assert values(store.ad_days(), "day(date_start)", "spend") == expected
    assert values(store.account_days(), "day(date_start)", "reach") == expected
    assert_same_rows(
        store.ad_days().select("id", "created_at").collect(), immutable_values
    )
    assert values(store.summary(), "month_year", "total_spend", "avg_reach") == [
        ("2025-01", 22, 22)
    ]


@pytest.mark.parametrize("table", TABLES)
def test_account_migration_leaves_each_row_unchanged_in_exactly_one_store(
    spark, tmp_path, table
):
    account_day_keys = [
        ("2025-01-10", "act"),
        ("2025-02-10", "act"),
        ("2025-01-10", "ACT"),
    ]
    fact_dfs = make_exported_dfs(
        spark,
        *(
            make_stored_row(day, ad_id=account_id, account_id=account_id, spend=1)
            for day, account_id in account_day_keys
        ),
    )
    source_store = Store(spark, tmp_path / "shared")
    summary_rows = [
        {"id": month, "month_year": month} for month in ("2020-01", "2025-02")
    ]
    source_store.set_up(*fact_dfs, make_df(spark, SUMMARY_SCHEMA, summary_rows))
    original_rows = (
        source_store.ad_days().collect(),
        source_store.account_days().collect(),
    )
    Store(spark, tmp_path / "own").set_up()

    with crash_before_write(table), pytest.raises(Stop):
        hand_over(source_store, "act", tmp_path / "own")
    target_store = hand_over(source_store, "act", tmp_path / "own")
    assert_same_rows(
        source_store.ad_days().union(target_store.ad_days()).collect(), original_rows[0]
    )
    assert_same_rows(
        source_store.account_days().union(target_store.account_days()).collect(),
        original_rows[1],
    )
    assert values(source_store.summary(), "month_year", "total_spend") == [
        ("2020-01", None),
        ("2025-01", 1),
    ]
    assert values(target_store.summary(), "month_year", "total_spend") == [
        ("2025-01", 1),
        ("2025-02", 1),
    ]


def test_account_migration_rejects_same_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="another store"):
        hand_over(Store(spark, tmp_path), "act", f"{tmp_path}/")


def test_rollback_does_not_shuffle_history_for_unaffected_dates(spark, tmp_path):
    rows = assign_positions(
        make_raw_row("2025-01-10", fetched_at="2025-03-02", spend="2")
    )
    ads_df, accounts_df = make_exported_dfs(
        spark,
        make_stored_row("2025-01-10", spend=1),
        make_stored_row("2024-06-01", spend=9),
    )
    feeds = make_df(spark, AD_FEED_SCHEMA, rows), make_df(
        spark, ACCOUNT_FEED_SCHEMA, []
    )
    store = Store(spark, tmp_path / "store")
    store.set_up(ads_df)
    Load(store).ads(feeds[0])

    ads_df.write.parquet(str(tmp_path / "export"))
    guard_expr = "if(year(date_start) = 2024, raise_error('another date was shuffled'), ad_name) AS ad_name"
    guarded_df = spark.read.parquet(str(tmp_path / "export")).selectExpr(
        "* EXCEPT (ad_name)", guard_expr
    )
    with sql_settings(spark, {"autoBroadcastJoinThreshold": "-1"}):
        revoke_loads(
            store,
            DateWindow(date(2025, 3, 2), date(2025, 3, 2)),
            LoadHistory(*feeds, guarded_df, accounts_df),
        )
    assert values(store.ad_days(), "spend") == [1, 9]
