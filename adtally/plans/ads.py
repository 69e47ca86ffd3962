"""Lifecycle, time series and purchase funnel queries for ads and campaigns."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analysis import actions, daily, lifecycle
from adtally.sources.tables import Tables


def ad_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's name and placement history, with effective date ranges."""
    return lifecycle.build_name_history(Tables(spark, data_dir).ad_days())


def creative_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group copied and renamed ads into families to measure each creative's overall performance."""
    return lifecycle.group_creative_families(Tables(spark, data_dir).ad_days())


def fatigue_by_ad_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how CTR, video engagement and ROAS decline with ad age in weeks."""
    return lifecycle.compute_fatigue_by_age(Tables(spark, data_dir).ad_days())


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, revenue and champion counts for ad cohorts by creation month."""
    return lifecycle.compute_cohort_metrics(Tables(spark, data_dir).ad_days())


def rolling_ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's trailing 7-day and 28-day spend, ROAS and cost per purchase."""
    return daily.compute_rolling_performance(Tables(spark, data_dir).ad_days())


def campaign_daily_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each campaign's gap-filled daily series, with month-to-date totals and projected month-end spend."""
    return daily.compute_campaign_pacing(Tables(spark, data_dir).ad_days())


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an ad's spend exceeded three times its median over the previous two weeks."""
    return daily.detect_spend_spikes(Tables(spark, data_dir).ad_days())


def spend_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more dates on which an ad had spend but no purchases."""
    return daily.find_zero_purchase_streaks(Tables(spark, data_dir).ad_days())


def action_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly count and value of every action type, including those that the load discards."""
    return actions.aggregate_action_types(Tables(spark, data_dir).read("ad_feed"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's monthly funnel from link click to purchase, with its true conversion rate."""
    return actions.compute_conversion_funnel(Tables(spark, data_dir).read("ad_feed"))
