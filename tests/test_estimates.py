"""Tests that compare sketch-based estimates with exact results."""

import math

import pytest
from adtally.plans import sql
from adtally.plans.estimates import (
    approx_active_ads,
    approx_ratio_quantiles,
    approx_rolling_active_ads,
)
from tests.support import run_sql

pytestmark = pytest.mark.parametrize("data", ["rough", "sf0.1", "empty"])


def assert_near(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= 0.03 * exact


def test_active_ids_are_within_three_percent(spark, data_dirs, data):
    _, exact_rows = run_sql(data_dirs[data], sql.statement("exact_active_ids"))
    for actual, expected in zip(
        sorted(approx_active_ads(spark, data_dirs[data]).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        for estimate, count in zip(actual[2:], expected[2:], strict=True):
            assert_near(estimate, count)


def test_rolling_active_ads_are_within_three_percent(spark, data_dirs, data):
    _, exact_rows = run_sql(data_dirs[data], sql.statement("exact_rolling_active_ads"))
    exact_by_key = {row[:2]: row[2:] for row in exact_rows}
    for row in approx_rolling_active_ads(spark, data_dirs[data]).collect():
        expected_ad_days, expected_ads = exact_by_key.pop(row[:2])
        assert row.ad_days_28d == expected_ad_days
        assert_near(row.ads_28d, expected_ads)
    assert not exact_by_key
