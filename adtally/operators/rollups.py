"""Monthly rollups of the daily facts. Ratios are always computed from sums, never averaged.

``ad_days`` and ``account_days`` are daily facts with ``month_year``. Every rollup uses partial
aggregation before its shuffle, so a large account or month does not cause task skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.champion import DEFAULT_CHAMPION_RULE, ChampionRule
from adtally.functions.dates import filter_to_month, date_or_today
from adtally.functions.ratios import Ratio, named_ratios, performance_ratios
from adtally.functions.sums import sum_columns, sum_columns_or_zero
from adtally.schemas import (
    IDENTITY_COLUMNS,
    MEASURES_SCHEMA,
    RATE_TYPE,
    SUMMARY_MEASURES_SCHEMA,
)

# The platform-reported outbound CTR, weighted by impressions. A row with a null CTR adds nothing
# to this numerator, but its impressions still count in the denominator.
WEIGHTED_CTR = "sum(outbound_ctr * impressions) AS weighted_ctr"


def build_monthly_ratios(video_basis: str = "monthly") -> dict[str, Ratio]:
    """Return the seven ratio definitions for a rollup that has the seven measures and :data:`WEIGHTED_CTR`."""
    return {
        **performance_ratios(video_basis),
        "outbound_ctr": Ratio("weighted_ctr", "impressions"),
    }


def _totals(ad_days: DataFrame, *group_keys: str) -> DataFrame:
    return ad_days.groupBy(*group_keys).agg(
        *sum_columns(*MEASURES_SCHEMA), F.expr(WEIGHTED_CTR)
    )


def aggregate_daily_totals(
    ad_days: DataFrame, id_column: str, *measures: str
) -> DataFrame:
    """Sum ``measures`` by ``id_column`` and ``date_start``, treating nulls as 0.

    The result has at most one row per id and date regardless of input size, so windows over it
    are safe from skew.
    """
    return ad_days.groupBy(id_column, "date_start").agg(*sum_columns_or_zero(*measures))


def ad_months(ad_days: DataFrame, video_basis: str = "monthly") -> DataFrame:
    """Compute totals and unrounded ratios by month and identity columns. An ad renamed mid-month has two rows."""
    ratio_exprs = (
        f"{ratio.sql} AS {name}"
        for name, ratio in build_monthly_ratios(video_basis).items()
    )
    return _totals(ad_days, "month_year", *IDENTITY_COLUMNS).selectExpr(
        "month_year", *IDENTITY_COLUMNS, *MEASURES_SCHEMA, *ratio_exprs
    )


def aggregate_ad_id_months(
    ad_days: DataFrame, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> DataFrame:
    """Compute spend, revenue, ROAS and champion status per month and ``ad_id``, unaffected by renames."""
    totals = ad_days.groupBy("month_year", "ad_id").agg(
        *sum_columns("spend", "purchase_value")
    )
    return totals.select("*", *named_ratios("roas"), rule.passes().alias("champion"))


def monthly_frequency(account_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean of daily frequency per month. ``avg_reach`` is the *sum* of daily reach."""
    return account_days.groupBy(*by, "month_year").agg(
        F.expr("count(*) AS account_days"),
        Ratio("sum(frequency)", "count(frequency)")
        .rounded(RATE_TYPE)
        .alias("avg_frequency"),
        F.expr("sum(reach) AS avg_reach"),
    )


def monthly_summary(
    ad_days: DataFrame,
    account_days: DataFrame,
    by: Sequence[str] = (),
    rule: ChampionRule = DEFAULT_CHAMPION_RULE,
    video_basis: str = "monthly",
) -> DataFrame:
    """Compute the 15 dashboard metrics for each month with ad rows, overall or grouped ``by`` ``account_id``.

    The ad facts are scanned once: the champion rule is evaluated on per-ad totals, which are then
    rolled up into the monthly totals.
    """
    return compute_summary_metrics(
        aggregate_monthly_totals(ad_days, by, rule), account_days, by, video_basis
    )


def aggregate_monthly_totals(
    ad_days: DataFrame,
    by: Sequence[str] = (),
    rule: ChampionRule = DEFAULT_CHAMPION_RULE,
) -> DataFrame:
    """Aggregate the sums and counts for each month's metrics. They are additive across disjoint sets of ads."""
    group_keys = [*by, "month_year"]
    counts = F.count("weighted_ctr").alias("rated_ads"), F.count_if(
        rule.passes()
    ).alias("champion_ads_count")
    return (
        _totals(ad_days, *group_keys, "ad_id")
        .groupBy(*group_keys)
        .agg(*sum_columns(*MEASURES_SCHEMA, "weighted_ctr"), *counts)
    )


def apply_totals_delta(
    totals: DataFrame, old_totals: DataFrame, new_totals: DataFrame
) -> DataFrame:
    """Update overall :func:`aggregate_monthly_totals` output by replacing some ads' ``old_totals`` with ``new_totals``.

    A load never leaves a measure null, but it can remove a month's last non-null outbound CTR.
    """
    measures = totals.columns[1:]
    negated_totals = old_totals.selectExpr(
        "month_year", *(f"-{name}" for name in measures)
    )
    updated_totals = (
        totals.union(negated_totals)
        .union(new_totals)
        .groupBy("month_year")
        .agg(*sum_columns(*measures))
    )
    return updated_totals.withColumn(
        "weighted_ctr", F.expr("if(rated_ads > 0, weighted_ctr, NULL)")
    )


def compute_summary_metrics(
    totals: DataFrame,
    account_days: DataFrame,
    by: Sequence[str] = (),
    video_basis: str = "monthly",
) -> DataFrame:
    """Compute the 15 dashboard metrics from :func:`aggregate_monthly_totals` output and the account facts."""
    join_keys = [*by, "month_year"]
    metrics = {
        **{
            f"total_{name}": F.expr(name)
            for name in MEASURES_SCHEMA
            if f"total_{name}" in SUMMARY_MEASURES_SCHEMA
        },
        **{
            f"avg_{name}": ratio.rounded(SUMMARY_MEASURES_SCHEMA[f"avg_{name}"])
            for name, ratio in build_monthly_ratios(video_basis).items()
        },
        "avg_frequency": F.expr("nvl(avg_frequency, 0)"),
        "avg_reach": F.expr("nvl(avg_reach, 0)"),
    }
    joined = totals.join(monthly_frequency(account_days, by), join_keys, "left")
    return joined.withColumns(metrics).select(*join_keys, *SUMMARY_MEASURES_SCHEMA)


def compute_month_summary(
    ad_days: DataFrame,
    account_days: DataFrame,
    summary: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return the refreshed dashboard row for the month containing ``as_of`` (default today).

    Only that month's facts are read. A month without ad rows falls back to its row in ``summary``, if any.
    """
    as_of_date = date_or_today(as_of)
    refreshed_df = monthly_summary(
        filter_to_month(ad_days, as_of_date), filter_to_month(account_days, as_of_date)
    )
    existing_df = summary.where(f"month_year = '{as_of_date:%Y-%m}'").select(
        *refreshed_df.columns
    )
    combined_df = refreshed_df.withColumn("fresh", F.lit(True)).unionByName(
        existing_df.withColumn("fresh", F.lit(False))
    )
    latest_df = combined_df.groupBy("month_year").agg(
        F.max_by(F.struct(*SUMMARY_MEASURES_SCHEMA), "fresh").alias("figures")
    )
    return latest_df.select("month_year", "figures.*")
