"""Least-squares linear regressions per campaign or ad, each fitted in a single aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.rollups import aggregate_daily_totals


def fit_response_curves(ad_days: DataFrame, min_dates: int = 14) -> DataFrame:
    """Regress log revenue on log spend for each campaign, using the dates with positive revenue and spend.

    ``elasticity`` is the percentage by which revenue grows with one percent more spend, so a value
    below 1 means diminishing returns. A campaign needs at least ``min_dates`` dates and non-constant spend.
    """
    daily_totals = aggregate_daily_totals(
        ad_days.where("campaign_id IS NOT NULL"),
        "campaign_id",
        "spend",
        "purchase_value",
    )
    return (
        daily_totals.where("spend > 0 AND purchase_value > 0")
        .withColumns({"x": F.log("spend"), "y": F.log("purchase_value")})
        .groupBy("campaign_id")
        .agg(
            F.expr("count(*) AS usable_dates"),
            F.expr("regr_slope(y, x) AS elasticity"),
            F.expr("regr_intercept(y, x) AS intercept"),
            F.expr("if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared"),
            F.expr("min(spend) < max(spend) AS spend_varies"),
        )
        .where(f"usable_dates >= {min_dates:d} AND spend_varies")
        .drop("spend_varies")
    )


def fit_click_rate_trends(ad_days: DataFrame, min_dates: int = 14) -> DataFrame:
    """Regress each ad's click rate on days since its first date, weighting each date by its impressions.

    A negative ``daily_slope`` indicates creative fatigue.
    """
    ad_window = Window.partitionBy("ad_id")
    daily_rates = (
        aggregate_daily_totals(ad_days, "ad_id", "impressions", "clicks")
        .where("impressions > 0")
        .selectExpr(
            "ad_id",
            "date_start",
            "double(impressions) AS weight",
            "100 * double(clicks) / impressions AS y",
        )
        .withColumn("x", F.datediff("date_start", F.min("date_start").over(ad_window)))
    )
    # Centre before summing the products, for numerical stability when the weights differ by orders of magnitude.
    total_weight = F.sum("weight").over(ad_window)
    centred = daily_rates.withColumns(
        {
            f"mean_{axis}": F.expr(f"sum(weight * {axis})").over(ad_window)
            / total_weight
            for axis in ("x", "y")
        }
    )
    slope = "try_divide(sum(weight * (x - mean_x) * (y - mean_y)), sum(weight * (x - mean_x) * (x - mean_x)))"
    return (
        centred.groupBy("ad_id")
        .agg(
            F.expr("count(*) AS usable_dates"),
            F.expr("min(date_start) AS first_date"),
            F.expr(f"max(mean_y) - max(mean_x) * {slope} AS start_rate"),
            F.expr(f"{slope} AS daily_slope"),
        )
        .where(f"usable_dates >= {min_dates:d}")
    )
