"""Daily time series for ads and campaigns: rolling metrics, pacing and anomaly detection.

Every window here runs over the output of :func:`adtally.operators.rollups.aggregate_daily_totals`, so
each window partition has at most one row per calendar date, however large an ad or campaign is.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.functions.literals import Number, decimal_literal
from adtally.functions.ratios import ratio
from adtally.functions.sums import to_cents, from_cents, to_money, sum_columns
from adtally.operators.rollups import aggregate_daily_totals
from adtally.schemas import MONEY_TYPE


def _ad_date_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-ad range window between two calendar-day offsets from the current row, inclusive."""
    return (
        Window.partitionBy("ad_id")
        .orderBy("day_number")
        .rangeBetween(start_offset, end_offset)
    )


def compute_rolling_performance(ad_days: DataFrame) -> DataFrame:
    """Compute trailing 7-day and 28-day metrics for each date an ad ran. Windows span calendar days, not rows."""
    daily_totals = aggregate_daily_totals(
        ad_days, "ad_id", "spend", "purchases", "purchase_value"
    ).withColumns(
        {
            "day_number": F.unix_date("date_start"),
            "cost": to_cents("spend"),
            "revenue": to_cents("purchase_value"),
        }
    )
    window_7d = _ad_date_window(-6, 0)
    window_28d = _ad_date_window(-27, 0)
    rolling_totals = daily_totals.withColumns(
        {
            "dates_7d": F.count("*").over(window_7d),
            **{
                f"{name}_7d": F.sum(name).over(window_7d)
                for name in ("cost", "revenue", "purchases")
            },
            **{
                f"{name}_28d": F.sum(name).over(window_28d)
                for name in ("cost", "revenue")
            },
        }
    )
    return rolling_totals.select(
        "ad_id",
        "date_start",
        "dates_7d",
        from_cents("cost_7d").alias("spend_7d"),
        "purchases_7d",
        ratio("revenue_7d", "cost_7d").alias("roas_7d"),
        ratio("cost_7d / 100", "purchases_7d").alias("cpa_7d"),
        from_cents("cost_28d").alias("spend_28d"),
        ratio("revenue_28d", "cost_28d").alias("roas_28d"),
    )


def compute_campaign_pacing(ad_days: DataFrame) -> DataFrame:
    """Compute each campaign's month-to-date spend and ROAS, and project month-end spend from the run rate.

    Missing dates are filled in between a campaign's first and last date of each month.
    """
    mtd_window = Window.partitionBy("campaign_id", "month_end").orderBy("date_start")
    mtd_totals = (
        aggregate_daily_totals(
            ad_days.where("campaign_id IS NOT NULL"),
            "campaign_id",
            "spend",
            "purchase_value",
        )
        .withColumn("month_end", F.last_day("date_start"))
        .withColumns(
            {
                "spend_to_date": F.sum("spend").over(mtd_window).cast(MONEY_TYPE),
                "value_to_date": F.sum("purchase_value")
                .over(mtd_window)
                .cast(MONEY_TYPE),
                "next_date": F.lead("date_start").over(mtd_window),
            }
        )
    )
    forward_filled = mtd_totals.selectExpr(
        "*",
        "explode(sequence(date_start, nvl(next_date - 1, date_start))) AS report_date",
    )
    return forward_filled.select(
        "campaign_id",
        "report_date",
        to_money("if(report_date = date_start, spend, 0)").alias("spend"),
        "spend_to_date",
        "value_to_date",
        ratio("value_to_date", "spend_to_date").alias("roas_to_date"),
        F.expr(
            "double(spend_to_date) * day(month_end) / day(report_date) AS projected_spend"
        ),
    )


def detect_spend_spikes(
    ad_days: DataFrame, history_days: int = 14, min_dates: int = 7, factor: Number = 3
) -> DataFrame:
    """Find dates on which an ad spent more than ``factor`` times its median over the previous ``history_days``.

    Dates without rows are excluded from the median, which requires at least ``min_dates`` values.
    """
    daily_totals = aggregate_daily_totals(ad_days, "ad_id", "spend").withColumns(
        {"day_number": F.unix_date("date_start"), "cost": to_cents("spend")}
    )
    sorted_history = F.sort_array(
        F.collect_list("cost").over(_ad_date_window(-history_days, -1))
    )
    # Sum the two middle values to get twice the median, which keeps the value in integer cents.
    twice_median = F.expr(
        "get(history, int((size(history) - 1) / 2)) + get(history, int(size(history) / 2))"
    )
    return (
        daily_totals.withColumn("history", sorted_history)
        .withColumn("middle", twice_median)
        .where(
            f"size(history) >= {min_dates:d} AND middle > 0 AND 2 * cost > {decimal_literal(factor)} * middle"
        )
        .selectExpr(
            "ad_id",
            "date_start",
            "spend",
            "bigint(size(history)) AS history_dates",
            "middle / 200 AS usual_spend",
            "2 * cost / middle AS factor",
        )
    )


def find_zero_purchase_streaks(ad_days: DataFrame, min_dates: int = 3) -> DataFrame:
    """Find streaks of at least ``min_dates`` dates during which an ad had spend but no purchases.

    Dates on which the ad did not run neither extend nor break a streak.
    """
    ad_window = Window.partitionBy("ad_id").orderBy("date_start")
    daily_totals = aggregate_daily_totals(
        ad_days, "ad_id", "spend", "purchases"
    ).withColumns(
        {
            "selling_dates_so_far": F.expr("count_if(purchases > 0)").over(ad_window),
            "is_latest": F.lead("date_start").over(ad_window).isNull(),
        }
    )
    return (
        daily_totals.where("purchases <= 0")
        .groupBy("ad_id", "selling_dates_so_far")
        .agg(
            F.expr("min(date_start) AS first_date"),
            F.expr("max(date_start) AS last_date"),
            F.expr("count(*) AS dry_dates"),
            *sum_columns("spend"),
            F.expr("any(is_latest) AS ongoing"),
        )
        .where(f"dry_dates >= {min_dates:d} AND spend > 0")
        .drop("selling_dates_so_far")
    )
