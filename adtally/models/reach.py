"""Estimate each account's unique monthly reach, which a sum of daily reach overstates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEWTON_STEPS = 5


def unique_reach(account_days: DataFrame) -> DataFrame:
    """Estimate each account's unduplicated monthly reach from its daily reach and frequency.

    The reports have no user-level data, so this assumes impressions are served at random to a fixed audience.
    With ``x`` impressions per audience member per day, the daily frequency is ``x / (1 - exp(-x))``, so
    the reported frequency determines ``x`` and therefore the ``audience``. Each day then reaches its reported
    share of that audience, independently of the other days. Real delivery favours users already reached,
    so the true reach tends to be lower. Both the true reach and the estimate are bounded by
    ``peak_daily_reach`` and ``summed_reach``.

    Days without positive reach are excluded. A month whose frequency is unknown or 1 is assumed to have no overlap.
    """
    month_window = Window.partitionBy("account_id", "month_year")
    daily_reach = account_days.where("reach > 0").selectExpr(
        "account_id",
        "month_year",
        "reach",
        """CASE WHEN impressions >= reach THEN double(impressions)
                WHEN frequency >= 1 THEN double(frequency) * reach END AS shown""",
    )
    mean_reach = F.expr("avg(if(shown IS NULL, NULL, reach))").over(month_window)
    daily_reach = daily_reach.withColumns(
        {
            "mean_shown": F.avg("shown").over(month_window),
            "mean_reach": mean_reach,
            "peak": F.max("reach").over(month_window),
        }
    ).withColumn(
        "frequency",
        F.expr("if(mean_shown > mean_reach, mean_shown / mean_reach, NULL)"),
    )

    # Start Newton's method from an upper bound on the root so that it converges monotonically.
    exposure = f"""aggregate(
        sequence(1, {NEWTON_STEPS}),
        least(frequency, 2 * (frequency - 1)),
        (x, step) -> x - nvl(try_divide(x + frequency * expm1(-x), 1 - frequency * exp(-x)), 0)
    )"""
    with_audience = daily_reach.withColumn(
        "audience",
        F.expr(f"if(frequency IS NULL, NULL, greatest(mean_shown / {exposure}, peak))"),
    )
    monthly_reach = with_audience.groupBy("account_id", "month_year").agg(
        F.expr("count(*) AS reach_days"),
        F.expr("sum(reach) AS summed_reach"),
        F.expr("max(reach) AS peak_daily_reach"),
        F.expr("max(audience) AS audience"),
        F.product(F.expr("1 - reach / audience")).alias("never_reached"),
        F.expr("sum(nvl(shown, reach)) AS shown"),
    )
    estimate = "nvl(bigint(round(audience * (1 - never_reached))), summed_reach)"
    return monthly_reach.withColumn(
        "unique_reach",
        F.expr(f"least(greatest({estimate}, peak_daily_reach), summed_reach)"),
    ).selectExpr(
        "account_id",
        "month_year",
        "reach_days",
        "summed_reach",
        "peak_daily_reach",
        "try_cast(round(audience) AS bigint) AS audience",
        "unique_reach",
        "shown / unique_reach AS monthly_frequency",
    )
