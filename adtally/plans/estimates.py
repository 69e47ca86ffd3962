"""Queries that return estimates: approximate aggregates, regressions, predictions and recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.analysis import estimates
from adtally.models import (
    budgets,
    champions,
    forecast,
    reach,
    revenue,
    segments,
    trends,
)
from adtally.plans import LAST_STORED_DAY, MID_MONTH_DAY
from adtally.sources.tables import Tables


def approx_active_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active ads, ad sets, campaigns and accounts per month, quarter and year."""
    return estimates.estimate_active_entities(Tables(spark, data_dir).ad_days())


def approx_rolling_active_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active ads per account and date over a trailing 28-day window."""
    return estimates.estimate_rolling_active_ads(Tables(spark, data_dir).ad_days())


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly benchmarks: approximate quartiles and 90th percentile of each ratio across ads."""
    return estimates.estimate_ratio_quantiles(Tables(spark, data_dir).ad_days())


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 2 percent of a month's spend, which dominate the cross-account summary."""
    return estimates.find_high_spend_accounts(Tables(spark, data_dir).ad_days())


def unique_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique reach per account and month."""
    return reach.unique_reach(Tables(spark, data_dir).account_days())


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a response curve of daily revenue against daily spend for each campaign."""
    return trends.fit_response_curves(Tables(spark, data_dir).ad_days())


def ad_fatigue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quickly each ad's CTR declines with the number of days it has run."""
    return trends.fit_click_rate_trends(Tables(spark, data_dir).ad_days())


def budget_reallocation(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_STORED_DAY
) -> DataFrame:
    """Recommend next month's campaign budgets based on revenue, bounded to 0.5x-2x this month's spend."""
    return budgets.reallocate_budgets(Tables(spark, data_dir).ad_days(), as_of)


def ad_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster video ads into four segments by CTR, hook rate and hold rate."""
    return segments.cluster_video_ads(Tables(spark, data_dir).ad_days())


def predict_champions(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict each ad's probability of being a champion at month end from the month's first ten days."""
    return champions.predict_champion_probability(
        Tables(spark, data_dir).ad_days(), score_from
    )


def predict_matured_revenue(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 5, 1)
) -> DataFrame:
    """Predict the revenue reported for each ad-day after one week, using its next-day fetch."""
    return revenue.estimate_matured_revenue(
        Tables(spark, data_dir).ad_rows(), train_before
    )


def forecast_account_spend(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = MID_MONTH_DAY,
    horizon: int = 7,
) -> DataFrame:
    """Forecast each active account's daily spend after ``as_of``, alongside actual spend."""
    return forecast.account_spend(Tables(spark, data_dir).ad_days(), as_of, horizon)
