"""Forecast each account's daily spend from its active ads."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import DateWindow, date_or_today
from adtally.functions.sums import to_money, sum_columns_or_zero
from adtally.operators.rollups import aggregate_daily_totals
from adtally.workspace import checkpoint_dataframe

HISTORY_DAYS = 28
ACTIVE_DAYS = 7

# The number of recent ads at which the small-account and large-account adjustments have equal weight.
MID_SIZE_ADS = 10


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Compute each weekday's spend across all accounts relative to an average day, starting with Monday."""
    daily_spend = (
        history.groupBy("date_start")
        .agg(F.expr("double(sum(spend)) AS spend"))
        .where("spend > 0")
    )
    means = dict(daily_spend.groupBy(F.weekday("date_start")).avg("spend").collect())
    return [
        means[weekday] / fmean(means.values()) if weekday in means else 1.0
        for weekday in range(7)
    ]


def account_spend(
    ad_days: DataFrame, as_of: date | None = None, horizon: int = 7
) -> DataFrame:
    """Return forecast and actual spend per account for each of the ``horizon`` days after ``as_of``.

    An account's spend jumps as its ads start and stop, so the forecast sums the ads still active on
    ``as_of``, each at its median daily spend over the last four weeks, adjusted for weekday seasonality.
    A small account is unlikely to see a spike, and loses an ad's spend when it stops. In a large account,
    spikes average out and new ads replace stopped ones. The account's ad count weights the two cases.

    Only accounts with a row in the last week are included. The forecast uses no data after ``as_of``.
    """
    as_of_date = date_or_today(as_of)
    account_ad_days = ad_days.where("account_id IS NOT NULL")
    history = account_ad_days.where(
        DateWindow.lookback(HISTORY_DAYS - 1, as_of_date).holds()
    )
    weekday_factor = F.lit(_compute_weekday_factors(history))[F.weekday("date_start")]

    ad_stats = checkpoint_dataframe(
        history.groupBy("account_id", "ad_id", "date_start")
        .agg(*sum_columns_or_zero("spend"))
        .withColumn("adjusted", F.expr("greatest(double(spend), 0D)") / weekday_factor)
        .groupBy("account_id", "ad_id")
        .agg(
            F.expr("median(adjusted) AS level"),
            F.expr("sum(adjusted) AS total"),
            F.expr("count(*) AS dates"),
            F.expr(f"datediff(DATE'{as_of_date}', max(date_start)) AS idle_days"),
        )
    )
    churn_rate, spike_share = ad_stats.agg(
        F.expr("nvl(try_divide(count_if(idle_days > 0), sum(dates)), 0D)"),
        F.expr("nvl(try_divide(sum(total), sum(level * dates)) - 1, 0D)"),
    ).first()

    account_stats = ad_stats.groupBy("account_id").agg(
        F.expr("min(idle_days) AS idle_days"),
        F.expr("sum(if(idle_days = 0, level, 0)) AS running"),
        F.expr(f"count(*) / (count(*) + {MID_SIZE_ADS}) AS largeness"),
    )
    churn_loss = (1 - F.pow(1 - churn_rate, "days_ahead")) * (1 - F.col("largeness"))
    spike_uplift = F.col("largeness") * spike_share
    forecasts = (
        account_stats.where(f"idle_days < {ACTIVE_DAYS}")
        .withColumn("days_ahead", F.expr(f"explode(sequence(1, {horizon:d}, 1))"))
        .withColumn("date_start", F.date_add(F.lit(as_of_date), "days_ahead"))
        .withColumn(
            "forecast_spend",
            F.col("running") * weekday_factor * (1 - churn_loss) * (1 + spike_uplift),
        )
    )
    forecast_window = DateWindow(
        as_of_date + timedelta(days=1), as_of_date + timedelta(days=horizon)
    )
    actuals = aggregate_daily_totals(
        account_ad_days.where(forecast_window.holds()), "account_id", "spend"
    )
    return forecasts.join(actuals, ["account_id", "date_start"], "left").select(
        "account_id",
        F.expr("date_start AS forecast_date"),
        "forecast_spend",
        to_money("nvl(spend, 0)").alias("actual_spend"),
    )
