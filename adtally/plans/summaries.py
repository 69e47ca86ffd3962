"""Queries for monthly metrics, from the dashboard summary down to individual ads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.analysis import performance
from adtally.operators import rollups
from adtally.plans import LAST_STORED_DAY, MID_MONTH_DAY
from adtally.sources.tables import Tables


def ad_month_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's monthly totals and the ratios derived from them."""
    return rollups.ad_months(Tables(spark, data_dir).ad_days())


def ad_id_month_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend, ROAS and champion status, identifying ads by ``ad_id`` only."""
    return rollups.aggregate_ad_id_months(Tables(spark, data_dir).ad_days())


def frequency_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean frequency and summed reach per month from the account report."""
    return rollups.monthly_frequency(Tables(spark, data_dir).account_days())


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 dashboard metrics across all accounts for each month with ad rows."""
    tables = Tables(spark, data_dir)
    return rollups.monthly_summary(tables.ad_days(), tables.account_days())


def account_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard metrics per account and month."""
    tables = Tables(spark, data_dir)
    return rollups.monthly_summary(
        tables.ad_days(), tables.account_days(), by=["account_id"]
    )


def current_month_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_STORED_DAY
) -> DataFrame:
    """Return the refreshed dashboard row for the month containing ``as_of``; ``None`` means today."""
    tables = Tables(spark, data_dir)
    return rollups.compute_month_summary(
        tables.ad_days(), tables.account_days(), tables.read("stored_summary"), as_of
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly performance at the ad set, campaign, account and grand total levels."""
    return performance.rollup_monthly_metrics(Tables(spark, data_dir).ad_days())


def month_to_date_comparison(
    spark: SparkSession, data_dir: str, as_of: date | None = MID_MONTH_DAY
) -> DataFrame:
    """Compare each account's month-to-date metrics with the same period of the previous month."""
    return performance.compare_month_to_date(Tables(spark, data_dir).ad_days(), as_of)


def roas_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each account's ROAS change into campaign performance, spend mix and campaign turnover effects."""
    return performance.decompose_roas_change(Tables(spark, data_dir).ad_days())


def video_rates_daily_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's monthly video ratios using the daily metric definitions."""
    return performance.compute_video_rates(Tables(spark, data_dir).ad_days())


def frequency_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's CTR and ROAS by daily ad frequency."""
    tables = Tables(spark, data_dir)
    return performance.compute_frequency_saturation(
        tables.ad_days(), tables.account_days()
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of spend across ads per account and month."""
    return performance.compute_spend_concentration(Tables(spark, data_dir).ad_days())
