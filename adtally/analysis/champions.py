"""Champion ad reports: listings, rankings, streaks and near misses.

There are two grains. The champion *list* evaluates each identity (all ids and names) separately, while
champion *counts* group by ``ad_id`` alone. They can disagree after a mid-month rename.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.champion import (
    DEFAULT_CHAMPION_RULE,
    ChampionRule,
    roas_exceeds,
    spend_exceeds,
)
from adtally.functions.dates import (
    filter_to_month,
    month_key,
    month_index,
    next_month,
    date_or_today,
    with_month,
)
from adtally.functions.literals import Number, decimal_literal, exact
from adtally.functions.ratios import EXACT_ROAS_SORT_KEYS, named_ratios, ratio
from adtally.functions.sums import to_money, sum_columns
from adtally.operators.rollups import (
    aggregate_ad_id_months,
    ad_months,
    aggregate_daily_totals,
)
from adtally.schemas import IDENTITY_COLUMNS, MONEY_TYPE, RATE_TYPE


def _roas_desc_order() -> list[Column | str]:
    return [*(F.expr(key).desc() for key in EXACT_ROAS_SORT_KEYS), *IDENTITY_COLUMNS]


def champions(
    ad_days: DataFrame,
    rule: ChampionRule = DEFAULT_CHAMPION_RULE,
    video_basis: str = "monthly",
) -> DataFrame:
    """Return each month's champions with their totals and ratios, in no particular order."""
    return ad_months(ad_days, video_basis).where(rule.passes())


def list_champions(
    ad_days: DataFrame, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> DataFrame:
    """Return the champions sorted by month and then ROAS, both descending."""
    return champions(ad_days, rule).orderBy(F.desc("month_year"), *_roas_desc_order())


def get_champions_for_month(
    ad_days: DataFrame,
    as_of: date | None = None,
    rule: ChampionRule = DEFAULT_CHAMPION_RULE,
) -> DataFrame:
    """Return the champions for the full month containing ``as_of`` (default today). No other month is read."""
    return champions(filter_to_month(ad_days, date_or_today(as_of)), rule)


def get_top_champions_for_month(
    ad_days: DataFrame,
    as_of: date | None = None,
    k: int = 10,
    rule: ChampionRule = DEFAULT_CHAMPION_RULE,
) -> DataFrame:
    """Return the top ``k`` champions by ROAS for the month containing ``as_of`` (default today)."""
    sort_keys = _roas_desc_order()
    top_champions = (
        get_champions_for_month(ad_days, as_of, rule).orderBy(*sort_keys).limit(k)
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("month_year").orderBy(*sort_keys))
        .alias("place")
    )
    metrics = (
        "roas",
        "spend",
        "cpa",
        "hook_rate",
        "hold_rate",
        "cost_per_hook",
        "outbound_ctr",
    )
    return top_champions.select(rank, "ad_name", "campaign_name", *metrics)


def get_top_champions_per_account(
    ad_days: DataFrame, k: int = 10, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> DataFrame:
    """Return the top ``k`` champions by ROAS for each account and month.

    Each task emits only its local top ``k`` per account and month, so large accounts are cheap to rank.
    """
    rank_window = Window.partitionBy("account_id", "month_year").orderBy(
        *_roas_desc_order()
    )
    ranked = champions(ad_days, rule).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.where(f"place <= {k:d}").select(
        "account_id",
        "month_year",
        "place",
        "ad_id",
        "ad_name",
        "campaign_name",
        "spend",
        "roas",
        "cpa",
    )


def compute_monthly_turnover(
    ad_days: DataFrame, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> DataFrame:
    """Count each month's ads and champions, and the champions retained, gained and lost month over month."""
    ad_window = Window.partitionBy("ad_id").orderBy("number")
    monthly_ads = aggregate_ad_id_months(ad_days, rule).withColumn(
        "number", month_index()
    )
    is_retained = F.expr("champion") & F.max("champion").over(
        ad_window.rangeBetween(-1, -1)
    )
    monthly_counts = (
        monthly_ads.withColumn("kept", is_retained)
        .groupBy("month_year")
        .agg(
            F.expr("count(*) AS ads"),
            F.expr("count_if(champion) AS champion_count"),
            F.expr("count_if(kept) AS kept_count"),
        )
    )
    # Carry each champion count forward one month to avoid a self-join, which would rescan the facts.
    stacked_counts = monthly_counts.withColumn("following", next_month()).selectExpr(
        """stack(2,
            month_year, ads, champion_count, kept_count, 0L,
            following,  0L,  0L,             0L,         champion_count
        ) AS (month_year, ads, champion_count, kept_count, previous_count)"""
    )
    return (
        stacked_counts.groupBy("month_year")
        .agg(*sum_columns("ads", "champion_count", "kept_count", "previous_count"))
        .where("ads > 0")
        .selectExpr(
            *monthly_counts.columns,
            "champion_count - kept_count AS new_count",
            "previous_count - kept_count AS lost_count",
        )
    )


def find_count_mismatches(
    ad_days: DataFrame, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> DataFrame:
    """Find ad-months whose row count in the champion list differs from their count in the summary."""
    identity_totals = ad_days.groupBy("month_year", *IDENTITY_COLUMNS).agg(
        *sum_columns("spend", "purchase_value")
    )
    ad_totals = identity_totals.groupBy("month_year", "ad_id").agg(
        F.expr("count(*) AS identities"),
        F.count_if(rule.passes()).alias("listed"),
        *sum_columns("spend", "purchase_value"),
    )
    return (
        ad_totals.withColumn("counted", rule.passes().cast("bigint"))
        .where("listed != counted")
        .select(
            "month_year",
            "ad_id",
            "identities",
            "listed",
            "counted",
            "spend",
            *named_ratios("roas"),
        )
    )


def find_champion_streaks(
    ad_days: DataFrame, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> DataFrame:
    """Find each ad's streaks of consecutive champion months; ``ongoing`` ones reach the latest month in the facts."""
    latest_month = ad_days.agg(month_key("max(date_start)")).scalar()
    # Gaps and islands: month index minus row number is constant within a streak, so it serves as the streak id.
    row_number = F.row_number().over(Window.partitionBy("ad_id").orderBy("month_year"))
    streaks = (
        aggregate_ad_id_months(ad_days, rule)
        .where("champion")
        .withColumn("stretch", month_index() - row_number)
        .groupBy("ad_id", "stretch")
        .agg(
            F.expr("count(*) AS month_count"),
            F.expr("min(month_year) AS first_month"),
            F.expr("max(month_year) AS last_month"),
            *sum_columns("spend", "purchase_value"),
        )
    )
    is_ongoing = (F.col("last_month") == latest_month).alias("ongoing")
    return streaks.select(
        "ad_id",
        "first_month",
        "last_month",
        "month_count",
        "spend",
        "purchase_value",
        *named_ratios("roas"),
        is_ongoing,
    )


def find_qualification_dates(
    ad_days: DataFrame, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> DataFrame:
    """Find when each ad's month-to-date totals first met ``rule``, and whether its final monthly totals do."""
    mtd_window = Window.partitionBy("month_year", "ad_id").orderBy("date_start")
    daily_totals = with_month(
        aggregate_daily_totals(ad_days, "ad_id", "spend", "purchase_value")
    )
    mtd_totals = daily_totals.withColumns(
        {
            name: F.sum(name).over(mtd_window).cast(MONEY_TYPE)
            for name in ("spend", "purchase_value")
        }
    )
    return (
        mtd_totals.withColumn(
            "qualified_on", F.expr(f"if({rule.sql}, date_start, NULL)")
        )
        .groupBy("month_year", "ad_id")
        .agg(
            F.expr("min(qualified_on) AS first_date"),
            F.expr("min_by(spend, qualified_on) AS spend_then"),
            F.expr("count(qualified_on) AS qualifying_dates"),
            F.expr("max(qualified_on) = max(date_start) AS champion"),
        )
        .where("qualifying_dates > 0")
    )


def find_near_misses(
    ad_days: DataFrame,
    margin: Number = "0.2",
    rule: ChampionRule = DEFAULT_CHAMPION_RULE,
) -> DataFrame:
    """Find non-champion ads that would qualify if both thresholds were lowered by the fraction ``margin``."""
    threshold_factor = 1 - exact(margin)
    relaxed_rule = ChampionRule(
        exact(rule.min_roas) * threshold_factor,
        exact(rule.min_spend) * threshold_factor,
    )
    unmet_threshold_sql = f"""CASE WHEN {roas_exceeds(rule.min_roas)} THEN 'spend'
                     WHEN {spend_exceeds(rule.min_spend)} THEN 'roas'
                     ELSE 'both' END AS lacks"""
    near_misses = aggregate_ad_id_months(ad_days, rule).where(
        f"NOT champion AND {relaxed_rule.sql}"
    )
    return near_misses.selectExpr(
        "month_year", "ad_id", "spend", "roas", unmet_threshold_sql
    )


def sweep_thresholds(
    ad_days: DataFrame,
    min_roas_values: Sequence[Number],
    min_spend_values: Sequence[Number],
) -> DataFrame:
    """Compute the monthly champion count and spend share for every pair of ROAS and spend thresholds.

    Ads are pre-aggregated by the thresholds they pass, so only a few groups are exploded across the grid.
    """
    threshold_groups = (
        aggregate_ad_id_months(ad_days)
        .groupBy(
            "month_year",
            F.expr(
                f"array({', '.join(map(roas_exceeds, min_roas_values))}) AS roas_passed"
            ),
            F.expr(
                f"array({', '.join(map(spend_exceeds, min_spend_values))}) AS spend_passed"
            ),
        )
        .agg(F.expr("count(*) AS ads"), *sum_columns("spend"))
    )
    grid_sql = ", ".join(
        f"""struct(
            cast({decimal_literal(min_roas)} AS {RATE_TYPE}) AS min_roas,
            cast({decimal_literal(min_spend)} AS {MONEY_TYPE}) AS min_spend,
            roas_passed[{roas_index}] AND spend_passed[{spend_index}] AS passed
        )"""
        for (roas_index, min_roas), (spend_index, min_spend) in product(
            enumerate(min_roas_values), enumerate(min_spend_values)
        )
    )
    champion_spend_sql = "sum(if(passed, spend, 0))"
    return (
        threshold_groups.selectExpr(
            "month_year", "ads", "spend", f"inline(array({grid_sql}))"
        )
        .groupBy("month_year", "min_roas", "min_spend")
        .agg(
            F.expr("sum(if(passed, ads, 0)) AS champion_count"),
            to_money(champion_spend_sql).alias("champion_spend"),
            ratio(champion_spend_sql, "sum(spend)").alias("spend_share"),
        )
    )
