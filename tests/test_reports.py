"""Tests for validating and casting raw rows, with manually calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from adtally.operators.records import account_records, ad_records
from adtally.operators.reports import (
    ACCOUNT_REPORT,
    AD_REPORT,
    get_valid_rows,
    rejected,
)
from adtally.schemas import (
    ACCOUNT_FEED_SCHEMA,
    AD_FEED_SCHEMA,
    DAILY_RATIOS_SCHEMA,
    MEASURES_SCHEMA,
    THRUPLAYS_COLUMN,
)
from adtally.sinks.quarantine import InvalidInputError, Quarantine
from tests.support import (
    assert_same_rows,
    entries,
    make_df,
    assign_positions,
    make_raw_row,
    values,
)


def make_purchase_actions(count: str | None, value: str | None = "0") -> dict:
    return {
        "actions": entries(("purchase", count)),
        "action_values": entries(("purchase", value)),
    }


# Maps each case name to (raw input fields, expected record values).
RECORD_CASES = {
    "ordinary": (
        {
            "impressions": "1000",
            "spend": "50.00",
            "clicks": "20",
            "actions": entries(
                ("link_click", "9"), ("purchase", "2"), ("video_view", "300")
            ),
            "action_values": entries(("purchase", "400.00")),
            THRUPLAYS_COLUMN: entries(("video_view", "60")),
        },
        {
            "cvr": 2,
            "cpa": 25,
            "roas": 8,
            "hook_rate": 30,
            "hold_rate": 6,
            "cost_per_hook": 0.17,
            "video_view": 300,
        },
    ),
    "keys only": (
        {},
        {
            **dict.fromkeys(MEASURES_SCHEMA, 0),
            **dict.fromkeys([*DAILY_RATIOS_SCHEMA, "outbound_ctr"]),
        },
    ),
    "empty numbers": (
        {"impressions": "", "spend": "", "clicks": ""},
        dict.fromkeys(MEASURES_SCHEMA, 0),
    ),
    "first entry wins": (
        {"actions": entries(("purchase", "2.999"), ("purchase", "7"))},
        {"purchases": 2},
    ),
    "six places come before the cut": (
        make_purchase_actions("2.9999996"),
        {"purchases": 3},
    ),
    "look-alike types": (
        {"actions": entries(("Purchase", "1"), ("app_purchase", "x"))},
        {"purchases": 0},
    ),
    "null value": (
        make_purchase_actions(None, None),
        {"purchases": 0, "purchase_value": 0},
    ),
    "no click rate entries": ({"outbound_clicks_ctr": []}, {"outbound_ctr": None}),
    "null click rate entry": ({"outbound_clicks_ctr": [None]}, {"outbound_ctr": 0}),
    "first click rate entry": (
        {"outbound_clicks_ctr": entries((None, "0.52"), ("x", "9"))},
        {"outbound_ctr": 0.52},
    ),
    "spend without purchases": ({"spend": "10"}, {"roas": 0, "cpa": None}),
    "refund": (
        {"spend": "-10", **make_purchase_actions("2", "20")},
        {"cpa": -5, "roas": None},
    ),
    "two roundings": (
        {"spend": "200.01", **make_purchase_actions("1", "0.01")},
        {"roas": 0.0001},
    ),
    "exact half": ({"impressions": "128", "clicks": "1"}, {"cvr": 0.7813}),
    "ratios use unrounded amounts": (
        {"spend": "0.004", **make_purchase_actions("1", "1")},
        {"spend": 0, "roas": 250},
    ),
    "ratio too large": (
        {"spend": "0.000001", **make_purchase_actions("1", "999999999999")},
        {"roas": None},
    ),
    "carry into a thirteenth digit": (
        {"spend": "999999999999.9999995"},
        {"spend": 10**12},
    ),
    "negative impressions": (
        {"impressions": "-5", "clicks": "1"},
        {"cvr": None, "hook_rate": None},
    ),
    "local creation day": (
        {"created_time": "2024-01-31T23:30:00-0300"},
        {"ad_created_time": date(2024, 1, 31)},
    ),
    "unknown creation day": ({"created_time": "unknown"}, {"ad_created_time": None}),
    "period across months": (
        {"date_start": "2024-12-31", "date_stop": "2025-01-02"},
        {"month_year": "2024-12"},
    ),
}

# Pairs of (synthetic malformed input fields, columns expected in bad_fields).
INVALID_ROW_CASES = [
    ({"ad_id": None}, "ad_id"),
    ({"date_start": "2025-02-30", "date_stop": None}, "date_start,date_stop"),
    ({"date_start": "2025-1-5"}, "date_start"),
    ({"impressions": "2.9", "clicks": " "}, "impressions,clicks"),
    ({"impressions": "1234567890123"}, "impressions"),
    ({"spend": "1e3"}, "spend"),
    ({"spend": "5\n"}, "spend"),
    (make_purchase_actions("", "n/a"), "actions,action_values"),
    ({"actions": entries(("purchase", "x"), ("video_view", "y"))}, "actions"),
    ({"outbound_clicks_ctr": entries(("any", "1,5"))}, "outbound_clicks_ctr"),
]


@pytest.fixture(scope="module")
def records(spark):
    raw_rows = assign_positions(
        *(
            make_raw_row(ad_id=case, **fields)
            for case, (fields, _) in RECORD_CASES.items()
        )
    )
    return {
        row.ad_id: row
        for row in ad_records(
            AD_REPORT.valid_rows(make_df(spark, AD_FEED_SCHEMA, raw_rows))
        ).collect()
    }


@pytest.fixture
def mixed_feed(spark):
    return make_df(
        spark,
        AD_FEED_SCHEMA,
        assign_positions(
            *(make_raw_row(**fields) for fields, _ in INVALID_ROW_CASES),
            make_raw_row(spend=" +7 ")
        ),
    )


@pytest.mark.parametrize("case", RECORD_CASES)
def test_record_values(records, case):
    expected = {
        name: Decimal(str(v)) if isinstance(v, float) else v
        for name, v in RECORD_CASES[case][1].items()
    }
    assert {name: records[case][name] for name in expected} == expected


def test_bad_fields_lists_each_invalid_column_once_in_schema_order(mixed_feed):
    actual = values(AD_REPORT.invalid_rows(mixed_feed), "pos", "bad_fields")
    assert actual == [
        (pos, bad_fields) for pos, (_, bad_fields) in enumerate(INVALID_ROW_CASES)
    ]


def test_screen_matches_separate_valid_and_invalid_filters(mixed_feed):
    screened_df = AD_REPORT.screen(mixed_feed)
    assert_same_rows(
        rejected(screened_df).collect(), AD_REPORT.invalid_rows(mixed_feed).collect()
    )
    assert_same_rows(
        get_valid_rows(screened_df).collect(),
        AD_REPORT.valid_rows(mixed_feed).collect(),
    )
    assert values(get_valid_rows(screened_df), "spend") == [7]


def test_quarantine_preserves_and_deduplicates_invalid_rows(
    spark, mixed_feed, tmp_path
):
    quarantine = Quarantine(spark, tmp_path)
    assert quarantine.rows(AD_REPORT).isEmpty()
    for _ in range(2):
        quarantine.validate(AD_REPORT, mixed_feed)
    assert_same_rows(
        quarantine.rows(AD_REPORT).collect(),
        AD_REPORT.invalid_rows(mixed_feed).collect(),
    )


def test_strict_validation_fails_only_on_invalid_rows(spark, mixed_feed, tmp_path):
    quarantine = Quarantine(spark, tmp_path)
    quarantine.validate(
        AD_REPORT,
        make_df(spark, AD_FEED_SCHEMA, assign_positions(make_raw_row())),
        strict=True,
    )
    with pytest.raises(InvalidInputError, match="bad_fields"):
        quarantine.validate(AD_REPORT, mixed_feed, strict=True)


def test_deduplication_keeps_latest_valid_row_including_nulls(spark):
    raw_rows = assign_positions(
        make_raw_row(spend="1", ad_name="old", fetched_at="2025-02-01", run_id=9),
        make_raw_row(spend="2", ad_name="old", run_id=1, page=9),
        make_raw_row(spend="3", ad_name="old", run_id=2),
        make_raw_row(spend="4", ad_name=None, run_id=2, date_start=" 2025-01-10 "),
        make_raw_row(spend="broken", run_id=3),
    )
    assert values(
        ad_records(AD_REPORT.valid_rows(make_df(spark, AD_FEED_SCHEMA, raw_rows))),
        "spend",
        "ad_name",
    ) == [(4, None)]


def test_account_id_falls_back_to_request_account_id_only_when_null(spark):
    raw_rows = assign_positions(
        make_raw_row(account_id="act", reach="1"),
        make_raw_row(
            account_id=None, reach="2", date_stop="2025-01-11", frequency="1.00004951"
        ),
        make_raw_row(account_id="", reach=""),
    )
    account_days_df = account_records(
        ACCOUNT_REPORT.valid_rows(make_df(spark, ACCOUNT_FEED_SCHEMA, raw_rows))
    )
    actual = values(
        account_days_df, "account_id", "reach", "day(date_stop)", "frequency"
    )
    assert actual == [("", 0, 10, 0), ("act", 2, 11, 1.0001)]
