"""Tests that validate models against brute-force results or held-out data and check for future data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.functions.dates import fetch_lag_days, with_month
from adtally.models.budgets import reallocate_budgets
from adtally.models.champions import predict_champion_probability
from adtally.models.forecast import account_spend
from adtally.models.lift import estimate_creator_effects
from adtally.models.reach import unique_reach
from adtally.models.revenue import estimate_matured_revenue
from adtally.models.segments import FEATURES, cluster_video_ads
from adtally.plans import MID_MONTH_DAY, estimates, sql
from adtally.plans.creators import creator_lift
from adtally.schemas import EXPORTED_ACCOUNT_DAY_SCHEMA, VIDEO_VIEWS_COLUMN
from adtally.sources.tables import Tables
from tests.support import (
    ad_days,
    assert_same_rows,
    make_df,
    run_sql,
    make_stored_row,
    values,
)

ALL_DATASETS = ["rough", "sf0.01", "empty"]


def numbers(rows, *columns) -> np.ndarray:
    """Return a 2D float array with one row per requested column."""
    return np.array([[float(row[name]) for row in rows] for name in columns])


def assert_matches_sql(result_df, data_dir, statement_name):
    """Assert that the result matches the reference SQL, ignoring columns added by the model."""
    columns, expected = run_sql(data_dir, sql.statement(statement_name))
    actual_df = result_df.select(*(name for name, _ in columns))
    assert actual_df.dtypes == columns
    assert_same_rows(actual_df.collect(), expected)


def test_champion_probability_meets_auc_and_brier_thresholds_on_holdout_months(
    spark, data_dirs
):
    probabilities, labels = numbers(
        estimates.predict_champions(spark, data_dirs["sf0.1"]).collect(),
        "probability",
        "champion",
    )
    auc = (
        np.sign(probabilities[labels == 1][:, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2
    assert auc > 0.95
    assert np.mean((probabilities - labels) ** 2) < 0.6 * labels.var()


def test_champion_probability_ignores_rest_of_scored_month(spark, data_dirs):
    ad_days_df = Tables(spark, data_dirs["sf0.01"]).ad_days()
    observed_df = ad_days_df.where("date_start < '2025-01-01' OR day(date_start) <= 10")
    assert_same_rows(
        *(
            predict_champion_probability(df, date(2025, 1, 1))
            .drop("champion")
            .collect()
            for df in (ad_days_df, observed_df)
        )
    )


@pytest.mark.parametrize("past_ads, chance", [(0, 0.5), (8, 0.1)])
def test_champion_probability_without_positive_training_examples(
    spark, past_ads, chance
):
    rows = [
        make_stored_row(),
        *(make_stored_row("2024-12-01", ad_id=str(i)) for i in range(past_ads)),
    ]
    assert values(
        predict_champion_probability(ad_days(spark, rows), date(2025, 1, 1)),
        "probability",
    ) == [chance]


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_matured_revenue_outperforms_early_value_baseline(spark, data_dirs, data):
    rows = (
        estimates.predict_matured_revenue(spark, data_dirs[data])
        .where("matured_value IS NOT NULL")
        .collect()
    )
    early, predicted, matured = numbers(
        rows, "early_value", "predicted_value", "matured_value"
    )
    assert np.linalg.norm(predicted - matured) < 0.6 * np.linalg.norm(early - matured)


def test_matured_revenue_ignores_later_fetches(spark, data_dirs):
    fetches_df = Tables(spark, data_dirs["sf0.01"]).ad_rows()
    observed_df = fetches_df.where(
        F.expr("fetched_at < '2025-05-09T00:00:00Z'") | (fetch_lag_days() == 1)
    )
    assert_same_rows(
        *(
            estimate_matured_revenue(df, date(2025, 5, 1))
            .drop("matured_value")
            .collect()
            for df in (fetches_df, observed_df)
        )
    )


@pytest.mark.parametrize("as_of", [MID_MONTH_DAY, date(2024, 11, 12)])
@pytest.mark.parametrize(
    "account",
    ["account_id", "if(crc32(account_id) % 3 = 0, 'a third of all', account_id)"],
)
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dirs, as_of, account):
    ad_days_df = (
        Tables(spark, data_dirs["sf0.1"])
        .ad_days()
        .withColumn("account_id", F.expr(account))
    )
    shifted_rows = (
        ad_days_df.groupBy("account_id", F.date_add("date_start", 7))
        .sum("spend")
        .collect()
    )
    previous_week_spend = {
        (account_id, day): spend or 0 for account_id, day, spend in shifted_rows
    }
    rows = account_spend(ad_days_df, as_of).collect()
    forecast, actual = numbers(rows, "forecast_spend", "actual_spend")
    baseline = np.array([float(previous_week_spend.get(row[:2], 0)) for row in rows])
    assert np.abs(forecast - actual).sum() < 0.8 * np.abs(baseline - actual).sum()


def test_forecast_ignores_data_after_as_of_date(spark, data_dirs):
    ad_days_df = Tables(spark, data_dirs["sf0.01"]).ad_days()
    observed_df = ad_days_df.where(f"date_start <= '{MID_MONTH_DAY}'")
    assert_same_rows(
        *(
            account_spend(df, MID_MONTH_DAY).drop("actual_spend").collect()
            for df in (ad_days_df, observed_df)
        )
    )


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, data_dirs, data):
    *features, labels = numbers(
        estimates.ad_segments(spark, data_dirs[data]).collect(), *FEATURES, "segment"
    )
    points = np.array(
        [(feature - feature.mean()) / feature.std() for feature in features]
    ).T
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) > 0.98
    assert (
        squared_distances[np.arange(len(points)), labels.astype(int)].sum()
        < 0.5 * (points**2).sum()
    )


@pytest.mark.parametrize("ads", [1, 5])
def test_identical_ads_share_a_segment(spark, ads):
    rows = [
        make_stored_row(ad_id=str(i), impressions=1000, **{VIDEO_VIEWS_COLUMN: 10})
        for i in range(ads)
    ]
    assert values(cluster_video_ads(ad_days(spark, rows)), "segment") == [0] * ads


def test_lift_estimation_raises_when_not_converged(spark, data_dirs):
    tables = Tables(spark, data_dirs["rough"])
    with pytest.raises(ArithmeticError, match="converge"):
        estimate_creator_effects(tables.ad_days(), tables.roster(), max_iterations=2)


@pytest.mark.parametrize(
    "spends, revenues, budgets",
    [
        ([100], [7], [100]),
        ([100, 300], [500, 1500], [100, 300]),
        ([100, 100], [400, 600], [80, 120]),
        ([100, 100], [1, 900], [50, 150]),
        ([200, 100], [1, 900], [100, 200]),
        ([900, 10, 90], [900, 900, 90], [980 * 10 / 11, 20, 980 / 11]),
    ],
)
def test_budgets_are_proportional_to_revenue_within_bounds(
    spark, spends, revenues, budgets
):
    rows = [
        make_stored_row(campaign_id=str(i), spend=spend, purchase_value=revenue)
        for i, (spend, revenue) in enumerate(zip(spends, revenues))
    ]
    allocations = (
        reallocate_budgets(ad_days(spark, rows), date(2025, 1, 1))
        .orderBy("campaign_id")
        .collect()
    )
    assert [row.budget for row in allocations] == pytest.approx(budgets)


def test_budget_bounds_must_include_current_spend(spark):
    with pytest.raises(ValueError, match="limits"):
        reallocate_budgets(ad_days(spark, []), lower="1.1")


def test_unique_reach_approximates_simulated_random_delivery(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = {}
    for audience_size, daily_impressions in (
        (200_000, 20_000),
        (50_000, 5_000),
        (3_000, 12_000),
    ):
        daily_user_ids = [
            rng.integers(
                audience_size, size=int(daily_impressions * rng.uniform(0.7, 1.3))
            )
            for _ in range(20)
        ]
        expected[str(audience_size)] = len(np.unique(np.concatenate(daily_user_ids)))
        rows += [
            make_stored_row(
                date(2025, 1, day),
                account_id=str(audience_size),
                impressions=len(user_ids),
                reach=len(set(user_ids)),
            )
            for day, user_ids in enumerate(daily_user_ids, start=1)
        ]
    estimated_df = unique_reach(
        with_month(make_df(spark, EXPORTED_ACCOUNT_DAY_SCHEMA, rows))
    )
    assert dict(values(estimated_df, "account_id", "unique_reach")) == pytest.approx(
        expected, rel=0.04
    )


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_unique_reach_is_between_peak_and_summed_daily_reach(spark, data_dirs, data):
    monthly_reach_df = estimates.unique_monthly_reach(spark, data_dirs[data])
    assert_matches_sql(monthly_reach_df, data_dirs[data], "monthly_reach_bounds")
    within_bounds = "unique_reach BETWEEN peak_daily_reach AND summed_reach AND monthly_frequency >= 1"
    assert monthly_reach_df.where(f"({within_bounds}) IS NOT TRUE").isEmpty()
