"""Rollup tests on a manually calculated month: champion thresholds, a renamed ad, null rates and missing reports."""

from datetime import date

import pytest

from adtally.analysis import champions, performance
from adtally.functions.champion import ChampionRule
from adtally.functions.dates import utc_now
from adtally.operators import rollups
from adtally.schemas import MEASURES_SCHEMA, SUMMARY_MEASURES_SCHEMA
from adtally.sources.tables import Tables
from tests.support import make_stored_row, values, write_tables

AD_COLUMNS = ("ad_id", "ad_name", "day", *MEASURES_SCHEMA, "outbound_ctr")
AD_DAYS = [
    ("A", "A", "2024-01-10", 10000, 600, 200, 10, 4200, 500, 2500, 1.5),
    ("A", "A", "2024-01-11", 30000, 600, 300, 5, 3000, 1000, 6000, None),
    ("B", "B", "2024-01-10", 10000, 1000, 100, 8, 9000, 200, 1000, 2.0),
    ("C", "C", "2024-01-10", 20000, 2000, 400, 20, 11000, 800, 4000, 1.0),
    ("D", "D old", "2024-01-10", 5000, 700, 50, 4, 4900, 100, 500, 0.5),
    ("D", "D new", "2024-01-31", 5000, 700, 50, 3, 4900, 100, 500, 0.5),
    ("E", "E", "2024-02-01", 0, 0, 0, 0, 0, 0, 0, None),
]
ACCOUNT_DAYS = [
    ("2024-01-10", 1.5, 30000),
    ("2024-01-11", 1.2, 25000),
    ("2024-01-20", 0, 0),
    ("2024-03-01", 2, 100),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("january"),
        stored_ad_days=[
            make_stored_row(**dict(zip(AD_COLUMNS, row))) for row in AD_DAYS
        ],
        stored_account_days=[
            make_stored_row(day, frequency=frequency, reach=reach)
            for day, frequency, reach in ACCOUNT_DAYS
        ],
        stored_summary=[
            make_stored_row(month_year=month, total_spend=1)
            for month in ("2024-01", "2024-03")
        ],
    )
    return Tables(spark, data_dir)


def test_champion_list_excludes_ads_at_threshold_or_split_by_rename(tables):
    champions_df = champions.list_champions(tables.ad_days())
    assert values(champions_df, "ad_id", "spend", *rollups.build_monthly_ratios()) == [
        ("A", 1200, 1.25, 80, 6, 3.75, 21.25, 0.8, 0.375)
    ]


def test_summary_counts_renamed_ad_and_skips_months_without_ads(tables):
    summary_df = rollups.monthly_summary(tables.ad_days(), tables.account_days())
    assert values(summary_df, "month_year", *SUMMARY_MEASURES_SCHEMA) == [
        (
            "2024-01",
            5600,
            80000,
            50,
            37000,
            1100,
            55000,
            6.6071,
            112,
            1.375,
            3.375,
            18.125,
            2.07,
            0.75,
            0.9,
            2,
        ),
        ("2024-02", 0, 0, 0, 0, 0, 0, *[None] * 7, 0, 0),
    ]


def test_daily_video_basis_swaps_hook_and_hold_counters(tables):
    summary_df = rollups.monthly_summary(
        tables.ad_days(), tables.account_days(), video_basis="daily"
    )
    january_df = summary_df.where("month_year = '2024-01'")
    assert values(
        january_df, "avg_hook_rate", "avg_hold_rate", "avg_cost_per_hook"
    ) == [(18.125, 3.375, 0.39)]


def test_champion_thresholds_and_top_k_are_configurable(tables):
    top_champions_df = champions.get_top_champions_for_month(
        tables.ad_days(), date(2024, 1, 1), k=3, rule=ChampionRule(5, 500)
    )
    assert values(top_champions_df, "place", "ad_name") == [
        (1, "B"),
        (2, "D new"),
        (3, "D old"),
    ]


def test_champion_list_is_sorted_by_month_and_roas_descending(spark, data_dirs):
    champion_rows = champions.list_champions(
        Tables(spark, data_dirs["sf0.01"]).ad_days()
    ).collect()
    assert len({row.month_year for row in champion_rows}) > 1
    sort_keys = [
        (row.month_year, row.purchase_value / row.spend) for row in champion_rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


@pytest.mark.parametrize("month, spend", [(1, [5600]), (2, [0]), (3, [1]), (4, [])])
def test_month_summary_is_recomputed_or_falls_back_to_stored_summary(
    tables, month, spend
):
    stored_df = tables.read("stored_summary")
    summary_df = rollups.compute_month_summary(
        tables.ad_days(), tables.account_days(), stored_df, date(2024, month, 5)
    )
    assert values(summary_df, "total_spend") == spend


def test_champions_default_to_current_month(spark, tmp_path):
    days = (utc_now().date(), "2020-01-01")
    rows = [
        make_stored_row(day, ad_id=str(day), spend=2000, purchase_value=20000)
        for day in days
    ]
    ad_days_df = Tables(spark, write_tables(tmp_path, stored_ad_days=rows)).ad_days()
    assert values(champions.get_champions_for_month(ad_days_df), "ad_id") == [
        rows[0]["ad_id"]
    ]


def test_month_to_date_clamps_to_end_of_shorter_previous_month(spark, tmp_path):
    rows = [
        make_stored_row(day, spend=1)
        for day in ("2025-01-31", "2025-02-28", "2025-03-01", "2025-03-31")
    ]
    ad_days_df = Tables(spark, write_tables(tmp_path, stored_ad_days=rows)).ad_days()
    assert values(
        performance.compare_month_to_date(ad_days_df, date(2025, 3, 31)),
        "spend",
        "prev_spend",
    ) == [(2, 1)]
