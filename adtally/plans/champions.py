"""Queries for champion ads: ads with monthly ROAS above 5.5 and monthly spend above 1,000."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.analysis import champions
from adtally.functions.champion import DEFAULT_CHAMPION_RULE, ChampionRule
from adtally.functions.literals import Number
from adtally.plans import LAST_STORED_DAY
from adtally.sources.tables import Tables
from adtally.store.views import create_champion_view


def champion_ads(
    spark: SparkSession,
    data_dir: str,
    min_roas: Number = DEFAULT_CHAMPION_RULE.min_roas,
    min_spend: Number = DEFAULT_CHAMPION_RULE.min_spend,
) -> DataFrame:
    """Return each month's champions with their totals and ratios, and create the ``champion_ads`` SQL view."""
    tables = Tables(spark, data_dir)
    rule = ChampionRule(min_roas, min_spend)
    create_champion_view(spark, tables.live_ad_days(), rule)
    return champions.list_champions(tables.ad_days(), rule)


def current_month_champions(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_STORED_DAY
) -> DataFrame:
    """Return the champions for the month containing ``as_of``; ``None`` means today."""
    return champions.get_champions_for_month(Tables(spark, data_dir).ad_days(), as_of)


def top_champions_by_roas(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = LAST_STORED_DAY,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` champions by ROAS for the month containing ``as_of``; ``None`` means today."""
    return champions.get_top_champions_for_month(
        Tables(spark, data_dir).ad_days(), as_of, k
    )


def top_champions_per_account(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` champions per account and month."""
    return champions.get_top_champions_per_account(Tables(spark, data_dir).ad_days(), k)


def champions_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, new, retained and lost champions per month."""
    return champions.compute_monthly_turnover(Tables(spark, data_dir).ad_days())


def champion_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renamed ads that cause a mismatch between the champion list and the summary's champion count."""
    return champions.find_count_mismatches(Tables(spark, data_dir).ad_days())


def champion_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ad's streaks of consecutive months as a champion."""
    return champions.find_champion_streaks(Tables(spark, data_dir).ad_days())


def champion_qualifying_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day each ad first qualified as a champion in a month, and whether it retained the status."""
    return champions.find_qualification_dates(Tables(spark, data_dir).ad_days())


def near_champions(
    spark: SparkSession, data_dir: str, margin: Number = "0.2"
) -> DataFrame:
    """Find ads that missed the champion thresholds by less than ``margin``, with their shortfalls."""
    return champions.find_near_misses(Tables(spark, data_dir).ad_days(), margin)


def champion_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    min_roas_values: Sequence[Number] = ("3.5", "4.5", "5.5", "6.5", "7.5"),
    min_spend_values: Sequence[Number] = (500, 1000, 2000, 5000),
) -> DataFrame:
    """Compute the monthly champion count and share of spend for each combination of ROAS and spend thresholds."""
    return champions.sweep_thresholds(
        Tables(spark, data_dir).ad_days(), min_roas_values, min_spend_values
    )
