"""Tests for ratio expressions (checked against exact fractions) and date windows."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from adtally.functions.champion import ChampionRule
from adtally.functions.dates import DateWindow, utc_date, utc_hour, utc_now
from adtally.functions.ratios import EXACT_ROAS_SORT_KEYS, DECIMAL_SCALES, Ratio
from adtally.schemas import MONEY_TYPE, RATE_TYPE
from tests.support import assert_same_rows, at, make_df, values

AMOUNTS_SCHEMA = {"purchase_value": MONEY_TYPE, "spend": MONEY_TYPE}


def make_amounts_df(spark, pairs_in_cents):
    rows = [
        dict(zip(AMOUNTS_SCHEMA, (Decimal(cents).scaleb(-2) for cents in pair)))
        for pair in pairs_in_cents
    ]
    return make_df(spark, AMOUNTS_SCHEMA, rows)


def round_half_away_from_zero(number: Fraction, places: int) -> Fraction:
    unscaled = math.floor(abs(number) * 10**places + Fraction(1, 2))
    return Fraction(unscaled if number >= 0 else -unscaled, 10**places)


def generate_edge_case_pairs() -> list[tuple[int, int]]:
    """Generate (dividend, divisor) pairs of all magnitudes, including rounding ties and near-ties up to 18 digits."""
    rng = random.Random(5)
    pairs = [
        tuple(rng.randrange(1, 10 ** rng.randint(1, 18)) for _ in AMOUNTS_SCHEMA)
        for _ in range(900)
    ] + [(0, 7)]
    for places in (2, 4, 6):
        for _ in range(150):
            odd, multiplier = 2 * rng.randrange(10**places) + 1, rng.randrange(
                1, 10 ** rng.randint(1, 17 - places)
            )
            pairs += [
                (odd * multiplier + offset, 2 * 10**places * multiplier)
                for offset in (-1, 0, 1)
            ]
    return [
        (dividend * rng.choice([1, -1]), divisor * rng.choice([1, -1]))
        for dividend, divisor in pairs
    ]


@pytest.mark.parametrize(
    "kind, in_percent, first_to",
    [
        (MONEY_TYPE, False, None),
        (RATE_TYPE, False, None),
        (RATE_TYPE, True, None),
        (RATE_TYPE, False, 6),
    ],
)
def test_rounded_ratios_are_exact(spark, kind, in_percent, first_to):
    ratio_expr = Ratio("purchase_value", "spend", in_percent).rounded(kind, first_to)
    for dividend, divisor, actual in (
        make_amounts_df(spark, generate_edge_case_pairs())
        .withColumn("ratio", ratio_expr)
        .collect()
    ):
        exact = Fraction(dividend) / Fraction(divisor)
        exact = round_half_away_from_zero(exact, first_to) if first_to else exact
        expected = round_half_away_from_zero(
            exact * (100 if in_percent else 1), DECIMAL_SCALES[kind]
        )
        assert actual == (
            expected if abs(expected) < 10 ** (18 - DECIMAL_SCALES[kind]) else None
        ), (dividend, divisor)


def test_roas_sort_order_is_exact_beyond_double_precision(spark):
    base_spend = 10**17
    pairs = [
        (6 * (base_spend + offset) + 1, base_spend + offset)
        for offset in (3, 1, 4, 0, 2)
    ] + [(7, 1), (11, 2), (-9, 2)]
    sorted_rows = (
        make_amounts_df(spark, pairs)
        .orderBy(*map(F.expr, EXACT_ROAS_SORT_KEYS))
        .collect()
    )
    roas_values = [
        Fraction(row.purchase_value) / Fraction(row.spend) for row in sorted_rows
    ]
    assert roas_values == sorted(roas_values)


def test_champion_thresholds_are_exclusive_and_exact(spark):
    amounts_df = make_amounts_df(
        spark,
        [
            (900000, 100000),
            (1100000, 200000),
            (550005, 100001),
            (550006, 100001),
            (-700, -100),
        ],
    )
    assert values(amounts_df.where(ChampionRule().passes()), "purchase_value") == [
        5500.06
    ]
    assert values(
        amounts_df.where(ChampionRule(6.5, -5).passes()), "purchase_value"
    ) == [-7, 9000]


def test_default_lookback_spans_eight_days_including_today():
    today_before_call = utc_now().date()
    window = DateWindow.lookback()
    assert today_before_call <= window.last <= utc_now().date()
    assert window.last - window.first == timedelta(days=7)


def test_lookback_cannot_be_negative():
    with pytest.raises(ValueError, match="negative"):
        DateWindow.lookback(-1)


@pytest.mark.parametrize(
    "last",
    [date(2024, 2, 29), date(2025, 2, 28), date(2024, 12, 31), date(2025, 1, 31)],
)
def test_month_window_spans_calendar_month(last):
    assert DateWindow.month_of(last.replace(day=15)) == DateWindow(
        last.replace(day=1), last
    )


def test_dates_and_hours_are_utc_regardless_of_session_time_zone(spark):
    timestamps_df = make_df(
        spark,
        {"t": "timestamp"},
        [{"t": "2025-03-01T00:10"}, {"t": "1969-12-31T23:59:59.9"}],
    )
    assert_same_rows(
        timestamps_df.select(utc_date("t"), utc_hour("t")).collect(),
        [
            (date(2025, 3, 1), at("2025-03-01T00:00")),
            (date(1969, 12, 31), at("1969-12-31T23:00")),
        ],
    )
