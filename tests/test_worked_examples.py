"""Tests for named queries against hand-calculated results, covering null groups, ties and boundary values."""

import math
from datetime import date
from decimal import Decimal

import pytest

from adtally.schemas import THRUPLAYS_COLUMN, VIDEO_VIEWS_COLUMN
from tests.support import (
    assert_same_rows,
    entries,
    discover_queries,
    assign_positions,
    make_raw_row,
    make_stored_row,
    write_tables,
)

QUERIES = discover_queries()
JANUARY, TENTH = "2025-01", date(2025, 1, 10)
ROSTER = [
    {"priority": priority, "alias": alias}
    for priority, alias in enumerate(["Otto", "Ida", "Uwe", "Zoe"])
]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on stored ad rows and any extra tables, then checks all or selected columns."""

    def assert_query_result(query_name, ads, expected, columns="*", **tables):
        data_dir = write_tables(
            tmp_path, stored_ad_days=ads, creator_roster=ROSTER, **tables
        )
        assert_same_rows(
            as_floats(QUERIES[query_name](spark, data_dir).select(*columns).collect()),
            as_floats(expected),
        )

    return assert_query_result


def as_floats(rows):
    normalized_rows = (
        [float(value) if isinstance(value, int | Decimal) else value for value in row]
        for row in rows
    )
    return sorted(
        normalized_rows,
        key=lambda row: [
            f"{cell:.6f}" if isinstance(cell, float) else repr(cell) for cell in row
        ],
    )


def ad(ad_id, spend, value=None, day="2025-01-10", **more):
    return make_stored_row(day, ad_id=ad_id, spend=spend, purchase_value=value, **more)


def test_action_type_totals(expect):
    action_values = entries(("like", "1.005"), ("lead", "3"))
    feed = assign_positions(
        make_raw_row(actions=entries(("superseded", "1"))),
        make_raw_row(
            actions=entries(
                ("like", "2.9"), ("like", "50"), ("Like", "x"), (None, "1"), None
            )
        ),
        make_raw_row(
            "2025-01-11", actions=entries(("like", "-1.9")), action_values=action_values
        ),
    )
    expected = [
        (JANUARY, "like", 2, 1, 1, 1.01),
        (JANUARY, "Like", 1, 1, 0, 0),
        (JANUARY, "lead", 1, 1, 0, 3),
    ]
    expect("action_type_totals", [], expected, ad_feed=feed)


def test_purchase_funnel(expect):
    ad_a_actions = entries(
        ("link_click", "8"),
        ("landing_page_view", "4.9"),
        ("add_to_cart", "6"),
        ("purchase", "1"),
    )
    ad_b_actions = entries(("link_click", "2"), ("link_click", "9"))
    feed = assign_positions(
        make_raw_row(actions=ad_a_actions),
        make_raw_row(ad_id="B", actions=ad_b_actions),
    )
    expect(
        "purchase_funnel",
        [],
        [(JANUARY, None, 10, 4, 6, 0, 1, 40, 150, 0, None, 10)],
        ad_feed=feed,
    )


def test_hierarchy_rollup(expect):
    ads = [
        ad("A", 10, 30, campaign_id="c", adset_id="s", purchases=2),
        ad("A", None, 5, "2025-01-11"),
    ]
    total_metrics = (1, 10, 3.5, 5)
    campaign_metrics = (1, 10, 3, 5)
    null_campaign_metrics = (1, 0, None, None)
    expected = [
        ("month", None, None, None, *total_metrics),
        ("account", "act", None, None, *total_metrics),
        ("campaign", "act", "c", None, *campaign_metrics),
        ("campaign", "act", None, None, *null_campaign_metrics),
        ("adset", "act", "c", "s", *campaign_metrics),
        ("adset", "act", None, None, *null_campaign_metrics),
    ]
    columns = [
        "grain",
        "account_id",
        "campaign_id",
        "adset_id",
        "ads",
        "spend",
        "roas",
        "cpa",
    ]
    expect("hierarchy_rollup", ads, expected, columns)


def test_rolling_ad_performance(expect):
    days = [
        date(2025, 1, 5),
        date(2025, 1, 11),
        date(2025, 1, 12),
        date(2025, 2, 1),
        date(2025, 2, 2),
    ]
    ads = [ad("A", 2**i, 6, day, purchases=i % 2) for i, day in enumerate(days)]
    expected_metrics = [
        (1, 1, 0, 6, None, 1, 6),
        (2, 3, 1, 4, 3, 3, 4),
        (2, 6, 1, 2, 6, 7, 18 / 7),
        (1, 8, 1, 0.75, 8, 15, 1.6),
        (2, 24, 1, 0.5, 24, 30, 0.8),
    ]
    expect(
        "rolling_ad_performance",
        ads,
        [("A", day, *row) for day, row in zip(days, expected_metrics)],
    )


def test_frequency_saturation(expect):
    days = [f"2025-01-0{day}" for day in range(1, 6)]
    accounts = [
        make_stored_row(day, frequency=frequency)
        for day, frequency in zip(days, ("1.25", "1.4999", "1.5", "0"))
    ]
    ads = [ad("A", 10, 20, day, impressions=100, clicks=5) for day in days]
    expected = [
        ("act", bucket, n, n, 100 * n, 10 * n, 5, 2, None)
        for bucket, n in ((1.25, 2), (1.5, 1), (None, 2))
    ]
    expect("frequency_saturation", ads, expected, stored_account_days=accounts)


def test_fatigue_by_ad_age(expect):
    created_time_by_day = {
        "01": "2025-01-05",
        "02": None,
        "08": "2025-01-02",
        "09": None,
    }
    ads = [
        ad("A", 1, int(day), f"2025-01-{day}", ad_created_time=created_time)
        for day, created_time in created_time_by_day.items()
    ]
    expected = [(None, 2, 2, 0.5), (0, 1, 2, 5), (1, 1, 1, 9)]
    expect(
        "fatigue_by_ad_age",
        [*ads, ad("undated", 1)],
        expected,
        ["age_week", "ads", "ad_days", "roas"],
    )


def test_launch_cohorts(expect):
    launch_fields = {"ad_created_time": "2024-12-31"}
    ads = [
        ad("A", 2000, 12000, **launch_fields),
        ad("A", 1, 0, "2024-11-30"),
        ad("B", 0, **launch_fields),
        ad("undated", 5),
    ]
    expected = [
        ("2024-12", -1, 2, 1, 0.5, 0, 1, 0, 0),
        ("2024-12", 1, 2, 1, 0.5, 1, 2000, 12000, 6),
    ]
    expect("launch_cohorts", ads, expected)


def test_creator_monthly_performance(expect):
    ads = [
        ad("A", 10, 50, adset_name="Ida + Otto"),
        ad("B", 10, 20, adset_name="uwe"),
        ad("C", 0, 99),
    ]
    expected = [
        ("Otto", 1, 1, 5),
        ("Ida", 1, 1, 5),
        ("Uwe", 3, 1, 2),
        (None, None, 1, None),
    ]
    expect(
        "creator_monthly_performance",
        ads,
        expected,
        ["creator", "place", "ads", "roas"],
    )


def test_creator_champion_rate(expect):
    ads = [
        ad("A", 2000, 20000, adset_name="Ida"),
        ad("A", 1, 0, "2025-01-31", adset_name="Otto"),
        ad("A", 2000, 20000, "2025-02-01", adset_name="Otto"),
        ad("B", 1000, 20000, adset_name="Otto Uwe"),
    ]
    expected = [
        ("Otto", 2, 3, 2, 1, 0.5),
        ("Uwe", 1, 1, 0, 0, 0),
        ("Ida", 0, 0, 0, 0, None),
        ("Zoe", 0, 0, 0, 0, None),
    ]
    expect("creator_champion_rate", ads, expected)


def test_creator_pair_performance(expect):
    ads = [
        ad("A", 10, 50, adset_name="Otto Ida"),
        ad("B", 10, adset_name="Ida Uwe Otto"),
    ]
    single_creator_ad = ad("C", 4, 6, adset_name="Otto")
    expect(
        "creator_pair_performance",
        [*ads, single_creator_ad],
        [("Ida", "Otto", 2, 20, 50, 2.5, None, 1.5)],
    )


def test_creator_tag_audit(expect):
    adset_names = [
        None,
        "Lotto",
        "Lotto Otto",
        "1otto_",
        "Otto Ida Uwe",
        "Florida Otto Uwe",
    ]
    expected = [
        (None, "untagged", 0, 0),
        ("Lotto", "inside_word", 1, 1),
        ("Otto Ida Uwe", "too_many", 3, 0),
    ]
    expected = [
        (*row, 1, 0) for row in (*expected, ("Florida Otto Uwe", "inside_word", 3, 1))
    ]
    expect(
        "creator_tag_audit",
        [ad(str(name), None, adset_name=name) for name in adset_names],
        expected,
    )


def test_champion_threshold_sweep(expect):
    passing_thresholds = {(3.5, 500), (4.5, 500)}
    expected = [
        (
            JANUARY,
            roas,
            spend,
            *((1, 1000, 0.25) if (roas, spend) in passing_thresholds else (0, 0, 0)),
        )
        for roas in (3.5, 4.5, 5.5, 6.5, 7.5)
        for spend in (500, 1000, 2000, 5000)
    ]
    expect("champion_threshold_sweep", [ad("A", 1000, 5500), ad("B", 3000)], expected)


def test_champion_count_mismatch(expect):
    metrics_by_ad = {
        "split": (600, 6000, 6000),
        "diluted": (2000, 12000, 0),
        "twice": (2000, 12000, 12000),
        "poor": (1, 1, 1),
    }
    ads = [
        ad(ad_id, spend, revenue, day, ad_name=name)
        for ad_id, (spend, *revenues) in metrics_by_ad.items()
        for revenue, day, name in zip(
            revenues, ("2025-01-10", "2025-01-11"), (None, "renamed")
        )
    ]
    expected = [
        ("split", 2, 0, 1, 1200, 10),
        ("diluted", 2, 1, 0, 4000, 3),
        ("twice", 2, 2, 1, 4000, 6),
    ]
    expect("champion_count_mismatch", ads, [(JANUARY, *row) for row in expected])


def test_top_champions_per_account(expect):
    tied_ads = [ad(ad_id, 2000, 12000, account_id=None) for ad_id in "abcdefghijZ"]
    ads = [
        *tied_ads,
        ad("best", 2000, "12000.01", account_id=None),
        ad("own", 2000, 12000),
        ad("short", 2000, 11000),
    ]
    expected = [
        *((None, rank, ad_id) for rank, ad_id in enumerate(["best", *"Zabcdefgh"], 1)),
        ("act", 1, "own"),
    ]
    expect("top_champions_per_account", ads, expected, ["account_id", "place", "ad_id"])


def test_run_outcomes(expect):
    run_fields = {"request_account_id": "act", "started_at": "2025-02-02"}
    runs = [
        {"run_id": run_id, "landed_as": "feed" if run_id else "pages", **run_fields}
        for run_id in range(6)
    ]
    # The malformed values are synthetic.
    ads = assign_positions(
        make_raw_row(),
        make_raw_row(" 2025-01-10"),
        make_raw_row(run_id=2, spend="?"),
        make_raw_row(run_id=4),
    )
    accounts = assign_positions(
        make_raw_row(),
        make_raw_row(run_id=2, reach="?"),
        make_raw_row(run_id=3, reach="?"),
        make_raw_row(run_id=9),
    )
    expected = [
        (1, "act", 2, 1, 0, 0, 1, "ok"),
        (2, "act", 1, 1, 1, 1, 0, "ads_invalid"),
        (3, "act", 0, 1, 0, 1, 0, "account_invalid"),
        (4, "act", 1, 0, 0, 0, 0, "one_sided"),
        (5, "act", 0, 0, 0, 0, 0, "empty"),
    ]
    expect(
        "run_outcomes",
        [],
        expected,
        load_runs=runs,
        ad_feed=ads * 2,
        account_feed=accounts,
    )


def test_merge_preview(expect):
    zero_metrics = dict.fromkeys(
        ("impressions", "clicks", "purchases", THRUPLAYS_COLUMN, VIDEO_VIEWS_COLUMN), 0
    )
    ads = [
        ad("same", 5, 0, **zero_metrics, fetched_at="2025-02-02"),
        ad("update", 5, None, **zero_metrics),
    ]
    ads.append(ad("stale", 1, fetched_at="2025-02-02T00:00:00.000001"))
    delta_by_action = {"same": 0, "update": 0, "stale": 0, "insert": 5}
    feed = assign_positions(
        *(
            make_raw_row(ad_id=action, account_id="act", spend="5")
            for action in delta_by_action
        )
    )
    expected = [
        (action, TENTH, TENTH, action, delta, 0)
        for action, delta in delta_by_action.items()
    ]
    expect("merge_preview", ads, expected, ad_feed=feed)


def test_impression_reconciliation(expect):
    ad_impressions = [
        ("A", "even", 3),
        ("B", "even", None),
        ("C", "off", 3),
        ("D", None, 1),
    ]
    ads = [
        ad(ad_id, 0, account_id=account_id, impressions=n)
        for ad_id, account_id, n in ad_impressions
    ]
    accounts = [
        make_stored_row(account_id=account_id, impressions=n)
        for account_id, n in (("even", 3), ("off", None), ("idle", 2))
    ]
    expected = [
        ("even", TENTH, 2, 3, 3, 0, "equal"),
        ("off", TENTH, 1, 3, 0, -3, "differs"),
        (None, TENTH, 1, 1, None, None, "ads_only"),
        ("idle", TENTH, 0, None, 2, None, "account_only"),
    ]
    expect("impression_reconciliation", ads, expected, stored_account_days=accounts)


def test_account_monthly_summary(expect):
    ads = [ad("A", 1000, 6000), ad("A", 3000, 20000, "2025-01-11", account_id=None)]
    frequency_by_day = {"2025-01-10": "1.0001", "2025-01-11": "2", "2025-02-01": "9"}
    accounts = [
        make_stored_row(day, frequency=frequency, reach=4)
        for day, frequency in frequency_by_day.items()
    ]
    columns = [
        "account_id",
        "total_spend",
        "avg_roas",
        "avg_cpa",
        "avg_frequency",
        "avg_reach",
        "champion_ads_count",
    ]
    expected = [
        ("act", 1000, 6, None, 1.5001, 8, 0),
        (None, 3000, 6.6667, None, 0, 0, 1),
    ]
    expect(
        "account_monthly_summary", ads, expected, columns, stored_account_days=accounts
    )


def test_video_rates_daily_basis(expect):
    ads = [
        ad(
            "video",
            10,
            impressions=200,
            **{VIDEO_VIEWS_COLUMN: 40, THRUPLAYS_COLUMN: 10},
        ),
        ad("still", 10, impressions=0),
    ]
    expected = [
        (JANUARY, "video", 200, 10, 40, 10, 20, 5, 0.25, 25),
        (JANUARY, "still", 0, 10, *[None] * 6),
    ]
    expect("video_rates_daily_basis", ads, expected)


def test_spend_response_curves(expect):
    curves = {
        "root": lambda n: (n * n, 3 * n),
        "flat": lambda n: (n, 5),
        "short": lambda n: (n, n - 1),
    }
    curves |= {"steady": lambda n: (5, n), None: lambda n: (n, n)}
    ads = [
        ad(str(campaign_id), *curve(n), date(2025, 1, n), campaign_id=campaign_id)
        for campaign_id, curve in curves.items()
        for n in range(1, 15)
    ]
    expect(
        "spend_response_curves",
        ads,
        [("root", 14, 0.5, math.log(3), 1), ("flat", 14, 0, math.log(5), None)],
    )


def test_ad_fatigue_trend(expect):
    # After a day with no impressions, CTR starts at 20% and drops one percentage point every two days.
    declining_ctr_rows = [
        ad("A", 0, 0, date(2025, 1, 2 + 2 * n), impressions=100, clicks=20 - n)
        for n in range(14)
    ]
    short_history_rows = [{**row, "ad_id": "B"} for row in declining_ctr_rows[1:]]
    zero_impressions_row = ad("A", 0, 0, "2025-01-01", impressions=0)
    expect(
        "ad_fatigue_trend",
        [zero_impressions_row, *declining_ctr_rows, *short_history_rows],
        [("A", 14, date(2025, 1, 2), 20, -0.5)],
    )


def test_approx_heavy_accounts(expect):
    spend_by_account = {
        "large": "965.01",
        "two percent": 20,
        "small": "14.99",
        None: 500,
        "refund": -300,
    }
    ads = [
        ad(str(account_id), spend, account_id=account_id)
        for account_id, spend in spend_by_account.items()
    ]
    expect(
        "approx_heavy_accounts",
        ads,
        [(JANUARY, "large", 965.01, 1000), (JANUARY, "two percent", 20, 1000)],
    )


def test_summary_drift(expect):
    zero_metrics = dict.fromkeys(
        ("avg_reach", "avg_frequency", "champion_ads_count"), 0
    )
    summary_rows = [
        {"id": month, "month_year": month, "total_spend": 7, **zero_metrics}
        for month in ("2024-01", JANUARY)
    ]
    expected = [
        ("total_spend", 7, 10),
        ("total_purchase_value", None, 5),
        ("avg_roas", None, 0.5),
    ]
    expect(
        "summary_drift",
        [ad("A", 10, 5)],
        [(JANUARY, *row, False) for row in expected],
        stored_summary=summary_rows,
    )
