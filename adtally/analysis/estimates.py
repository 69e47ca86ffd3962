"""Approximate aggregations using mergeable sketches, which keep shuffles small regardless of the number of ads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.literals import Number, decimal_literal
from adtally.functions.sums import to_money, sum_columns
from adtally.operators.rollups import ad_months, build_monthly_ratios

# HyperLogLog sketches use 2**14 registers: a standard error of 0.8 percent, and exact for small counts.
HLL_LG_CONFIG_K = 14
# Quantile sketches have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

ID_COLUMNS = {
    "ads": "ad_id",
    "adsets": "adset_id",
    "campaigns": "campaign_id",
    "accounts": "account_id",
}
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of the non-null values. They are hashed first because sketches skip empty strings."""
    return F.expr(
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_LG_CONFIG_K})"
    )


def estimate_active_entities(ad_days: DataFrame) -> DataFrame:
    """Estimate the distinct ads, ad sets, campaigns and accounts with impressions per month, quarter and year.

    Sketches are built from the facts once, by month, then merged into quarters and years.
    """
    monthly_sketches = (
        ad_days.where("impressions > 0")
        .groupBy("month_year")
        .agg(
            F.expr("count(*) AS ad_days"),
            *(
                _distinct_sketch(id_column).alias(name)
                for name, id_column in ID_COLUMNS.items()
            ),
        )
    )
    year_sql = "left(month_year, 4)"
    quarter_sql = "(int(right(month_year, 2)) + 2) div 3"
    periods_sql = f"explode(array(month_year, concat({year_sql}, '-Q', {quarter_sql}), {year_sql})) AS report_period"
    estimates = (
        F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in ID_COLUMNS
    )
    return (
        monthly_sketches.selectExpr("*", periods_sql)
        .groupBy("report_period")
        .agg(*sum_columns("ad_days"), *estimates)
    )


def estimate_rolling_active_ads(ad_days: DataFrame) -> DataFrame:
    """Estimate the distinct active ads over a trailing 28-day window for each account and date."""
    daily_sketches = (
        ad_days.where("impressions > 0")
        .groupBy("account_id", "date_start")
        .agg(F.expr("count(*) AS ad_days"), _distinct_sketch("ad_id").alias("ads"))
        .withColumn("day_number", F.unix_date("date_start"))
    )
    window_28d = (
        Window.partitionBy("account_id").orderBy("day_number").rangeBetween(-27, 0)
    )
    return daily_sketches.select(
        "account_id",
        "date_start",
        F.sum("ad_days").over(window_28d).alias("ad_days_28d"),
        F.hll_sketch_estimate(F.hll_union_agg("ads").over(window_28d)).alias("ads_28d"),
    )


def estimate_ratio_quantiles(ad_days: DataFrame) -> DataFrame:
    """Compute monthly benchmarks as approximate quantiles of each ratio, weighting all ads equally."""
    unpivoted_ratios = ad_months(ad_days).selectExpr(
        "month_year",
        f"explode(map({', '.join(f'{name!r}, {name}' for name in build_monthly_ratios())})) AS (metric, value)",
    )
    monthly_quantiles = (
        unpivoted_ratios.where("value IS NOT NULL")
        .groupBy("month_year", "metric")
        .agg(
            F.expr("count(*) AS n"),
            F.percentile_approx(
                "value", list(QUANTILES.values()), PERCENTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return monthly_quantiles.selectExpr(
        "month_year",
        "metric",
        "n",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def find_high_spend_accounts(
    ad_days: DataFrame, min_share: Number = "0.02", num_buckets: int = 256
) -> DataFrame:
    """Find the accounts with at least ``min_share`` of a month's positive spend.

    An account that has that share of the month also has it within any subset of the month's accounts that
    includes it. Accounts are therefore pre-filtered within hash buckets, and at most ``1 / min_share`` per
    bucket are shuffled to a single task. No sketch is needed, and ``spend_estimate`` is exact.
    """
    min_share_sql = decimal_literal(min_share)
    account_totals = (
        ad_days.where("spend > 0 AND account_id IS NOT NULL")
        .groupBy("month_year", "account_id")
        .agg(*sum_columns("spend"))
        .withColumn("bucket", F.expr(f"pmod(xxhash64(account_id), {num_buckets:d})"))
    )
    rank_window = Window.partitionBy("month_year", "bucket").orderBy(
        F.desc("spend"), "account_id"
    )
    bucket_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Always keep each bucket's top account so that every bucket total is included in the monthly sum.
    candidates = account_totals.withColumns(
        {
            "bucket_spend": F.sum("spend").over(bucket_window),
            "place": F.row_number().over(rank_window),
        }
    ).where(f"place = 1 OR spend >= bucket_spend * {min_share_sql}")
    month_spend = F.expr("sum(if(place = 1, bucket_spend, 0))").over(
        Window.partitionBy("month_year")
    )
    return (
        candidates.withColumn("month_spend", month_spend)
        .withColumn("month_spend", to_money("month_spend"))
        .where(f"spend >= month_spend * {min_share_sql}")
        .selectExpr(
            "month_year", "account_id", "double(spend) AS spend_estimate", "month_spend"
        )
    )
