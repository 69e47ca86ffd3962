"""Tests for the reports and audits, using small hand-computed cases and non-default parameters."""

from datetime import date

import pytest

from adtally.analysis import (
    champions,
    daily,
    deliveries,
    integrity,
    lifecycle,
    performance,
    revisions,
)
from adtally.functions.champion import ChampionRule
from adtally.operators.reports import AD_REPORT
from adtally.schemas import (
    AD_FEED_SCHEMA,
    LOAD_RUN_SCHEMA,
    PAGE_SCHEMA,
    SUMMARY_SCHEMA,
    SUMMARY_MEASURES_SCHEMA,
)
from tests.support import (
    ad_days,
    entries,
    make_df,
    assign_positions,
    page,
    make_raw_row,
    make_stored_row,
    values,
)

LOW_THRESHOLD_RULE = ChampionRule(min_roas=2, min_spend=10)


def january(day: int, **overrides) -> dict:
    return make_stored_row(date(2025, 1, day), **overrides)


def runs(spark, *days_and_lookbacks):
    """Build load runs for one account, numbered from 0 and started at noon on the given days of January."""
    common_fields = {"request_account_id": "act", "landed_as": "feed"}
    rows = [
        {
            **common_fields,
            "run_id": run_id,
            "started_at": f"2025-01-{day:02d}T12:00",
            "days_back": days_back,
        }
        for run_id, (day, days_back) in enumerate(days_and_lookbacks)
    ]
    return make_df(spark, LOAD_RUN_SCHEMA, rows)


def make_fetches(spark, *days_and_revenues):
    """Build versions of one ad's 10 January row, each with a spend of 20, fetched on the given days of January."""
    rows = (
        make_raw_row(
            fetched_at=f"2025-01-{day}",
            spend="20",
            action_values=entries(("purchase", str(revenue))),
        )
        for day, revenue in days_and_revenues
    )
    return AD_REPORT.valid_rows(make_df(spark, AD_FEED_SCHEMA, assign_positions(*rows)))


def test_champion_streak_spans_year_boundary_and_ends_at_missing_month(spark):
    months = ("2024-11", "2024-12", "2025-01", "2025-03")
    facts_df = ad_days(
        spark,
        [
            make_stored_row(f"{month}-05", spend=20, purchase_value=50)
            for month in months
        ],
    )
    streaks = values(
        champions.find_champion_streaks(facts_df, LOW_THRESHOLD_RULE),
        "first_month",
        "month_count",
        "ongoing",
    )
    assert streaks == [("2024-11", 3, False), ("2025-03", 1, True)]
    turnover = values(
        champions.compute_monthly_turnover(facts_df, LOW_THRESHOLD_RULE),
        "month_year",
        "kept_count",
        "lost_count",
    )
    assert turnover == [
        (month, kept_count, 0) for month, kept_count in zip(months, (0, 1, 1, 0))
    ]


def test_ad_can_qualify_then_lose_champion_status(spark):
    revenue_by_day = {1: 30, 2: 30, 3: 0, 4: 0}
    facts_df = ad_days(
        spark,
        [
            january(day, spend=8, purchase_value=revenue)
            for day, revenue in revenue_by_day.items()
        ],
    )
    result_df = champions.find_qualification_dates(facts_df, LOW_THRESHOLD_RULE)
    assert values(
        result_df, "day(first_date)", "spend_then", "qualifying_dates", "champion"
    ) == [(2, 16, 2, False)]


def test_near_misses_report_unmet_thresholds(spark):
    ads = {
        "spend": (10, 30),
        "roas": (20, 40),
        "both": (6, 7),
        "on the eased limit": (5, 50),
        "champion": (11, 23),
    }
    facts_df = ad_days(
        spark,
        [
            january(1, ad_id=name, spend=s, purchase_value=v)
            for name, (s, v) in ads.items()
        ],
    )
    actual = values(
        champions.find_near_misses(facts_df, 0.5, LOW_THRESHOLD_RULE), "ad_id", "lacks"
    )
    assert actual == [("both", "both"), ("roas", "roas"), ("spend", "spend")]


def test_roas_change_decomposes_into_rate_mix_and_turnover_effects(spark):
    campaign_months = [
        ("01", "kept", 50, 100),
        ("01", "gone", 50, 50),
        ("02", "kept", 75, 300),
        ("02", "new", 25, 200),
    ]
    rows = [
        make_stored_row(
            f"2025-{month}-01",
            campaign_id=campaign,
            spend=spend,
            purchase_value=revenue,
        )
        for month, campaign, spend, revenue in campaign_months
    ]
    result_df = performance.decompose_roas_change(ad_days(spark, rows))
    assert values(
        result_df, "prev_roas", "rate_effect", "mix_effect", "turnover_effect", "roas"
    ) == [(1.5, 1, 1, 1.5, 5)]


@pytest.mark.parametrize(
    "spends, needed",
    [([80, 20], 1), ([79.99, 20.01], 2), ([10] * 10, 8), ([10] * 11, 9)],
)
def test_spend_concentration_80_percent_threshold_is_inclusive(spark, spends, needed):
    facts_df = ad_days(
        spark,
        [
            january(1, ad_id=str(index), spend=spend)
            for index, spend in enumerate(spends)
        ],
    )
    assert values(performance.compute_spend_concentration(facts_df), "ads_for_80") == [
        needed
    ]


def test_spend_spike_must_exceed_multiple_of_rolling_median(spark):
    spend_by_day = {1: 500, 6: 10, 8: 10.01, 9: 25.02, 10: 25.02}
    facts_df = ad_days(
        spark, [january(day, spend=spend) for day, spend in spend_by_day.items()]
    )
    result_df = daily.detect_spend_spikes(
        facts_df, history_days=4, min_dates=2, factor=2.5
    )
    assert values(result_df, "day(date_start)", "history_dates", "usual_spend") == [
        (9, 2, 10.005)
    ]


def test_zero_purchase_streak_skips_missing_dates_and_ends_at_purchase(spark):
    purchases_by_day = {1: 0, 9: None, 10: 1, 11: 0, 12: 1, 13: 0, 14: 0}
    facts_df = ad_days(
        spark,
        [
            january(day, spend=1, purchases=count)
            for day, count in purchases_by_day.items()
        ],
    )
    actual = values(
        daily.find_zero_purchase_streaks(facts_df, min_dates=2),
        "day(first_date)",
        "day(last_date)",
        "ongoing",
    )
    assert actual == [(1, 9, False), (13, 14, True)]


def test_pacing_fills_date_gaps_and_projects_monthly_spend(spark):
    facts_df = ad_days(
        spark, [january(day, campaign_id="c", spend=6) for day in (1, 3)]
    )
    actual = values(
        daily.compute_campaign_pacing(facts_df),
        "day(report_date)",
        "spend",
        "spend_to_date",
        "projected_spend",
    )
    assert actual == [(1, 6, 6, 186), (2, 0, 6, 93), (3, 6, 12, 124)]


def test_reverting_to_previous_name_starts_new_version(spark):
    facts_df = ad_days(
        spark,
        [
            january(day, ad_name=name)
            for day, name in {1: "x", 5: "x", 6: None, 9: "x"}.items()
        ],
    )
    actual = values(
        lifecycle.build_name_history(facts_df),
        "version_no",
        "ad_name",
        "day(valid_to)",
        "row_count",
    )
    assert actual == [(1, "x", 6, 2), (2, None, 9, 1), (3, "x", None, 1)]


def test_periods_overlap_only_if_they_share_a_date(spark):
    periods = [(1, 5), (2, 2), (4, 7), (8, 9), (3, 1)]
    facts_df = ad_days(
        spark,
        [january(start, date_stop=date(2025, 1, stop)) for start, stop in periods],
    )
    actual = values(
        integrity.find_overlapping_periods(facts_df),
        "day(date_start)",
        "other_rows",
        "shared_days",
    )
    assert actual == [(1, 2, 3), (2, 1, 1), (4, 1, 2)]


def test_detects_source_deletion_when_later_covering_runs_omit_row(spark):
    facts_df = ad_days(
        spark,
        [
            january(10, ad_id=ad_id, fetched_at="2025-01-11T12:00")
            for ad_id in ("A", "gone")
        ],
    )
    runs_df = runs(spark, (11, 7), (12, 7), (17, None), (18, None), (20, 2**31 - 1))
    result_df = integrity.find_source_deletions(
        facts_df, runs_df, make_fetches(spark, (12, 0))
    )
    assert values(result_df, "ad_id", "asking_runs") == [("gone", 3)]


def test_incomplete_run_leaves_coverage_gap_to_backfill(spark):
    runs_df = runs(spark, (5, 2**31 - 1), (8, 3), (11, 3), (20, 3), (31, 30))
    assert deliveries.find_coverage_gaps(runs_df).isEmpty()

    incomplete_df = make_df(spark, PAGE_SCHEMA, [page(run_id=1, has_next=True)])
    reports_df = deliveries.check_report_completeness(
        make_df(spark, PAGE_SCHEMA, [page(run_id=1), page(run_id=2)]), incomplete_df
    )
    plan_df = deliveries.plan_backfills(runs_df, reports_df, as_of=date(2025, 1, 25))
    assert values(
        plan_df, "gaps", "missing_days", "day(first_missing)", "days_back"
    ) == [(2, 3 + 6, 5, 20)]


def test_only_days_outside_lookback_window_are_unsettled(spark):
    last_fetched = {
        1: "2025-01-04",
        2: "2025-01-04",
        3: "2025-01-03T23:00",
        7: "2025-01-07",
    }
    facts_df = ad_days(
        spark,
        [january(day, fetched_at=timestamp) for day, timestamp in last_fetched.items()],
    )
    result_df = integrity.unsettled(facts_df, date(2025, 1, 10), settle_days=3)
    assert values(result_df, "day(date_start)", "shortest_lag", "partial_days") == [
        (2, 2, 0),
        (3, 0, 1),
    ]


def test_detects_overflow_in_summary_table(spark):
    summary_row = make_stored_row(
        month_year="2025-01",
        total_spend=10**10,
        total_purchases=2**31 - 1,
        avg_roas=-(10**4),
    )
    result_df = integrity.find_overflows(
        make_df(spark, SUMMARY_SCHEMA, [summary_row]),
        SUMMARY_MEASURES_SCHEMA,
        ["month_year"],
    )
    assert values(result_df, "column_name", "amount") == [
        ("avg_roas", -(10**4)),
        ("total_spend", 10**10),
    ]


def test_longer_lookback_misses_fewer_revisions(spark):
    losses_df = revisions.compute_lookback_losses(
        make_fetches(spark, (11, 10), (13, 50), (19, 30)), [0, 2, 3, 9]
    )
    assert values(losses_df, "days_back", "ad_days", "value_missed") == [
        (0, 0, 0),
        (2, 1, 20),
        (3, 1, -20),
        (9, 0, 0),
    ]


def test_refund_revokes_champion_status_without_changing_earlier_totals(spark):
    totals_df = revisions.compute_totals_by_fetch_day(
        make_fetches(spark, (11, 10), (13, 50), (19, 30)), LOW_THRESHOLD_RULE
    )
    actual = values(
        totals_df,
        "day(known_on)",
        "ad_days",
        "spend",
        "purchase_value",
        "champion_ads_count",
    )
    assert actual == [(11, 1, 20, 10, 0), (13, 1, 20, 50, 1), (19, 1, 20, 30, 0)]
