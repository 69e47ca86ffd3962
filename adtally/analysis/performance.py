"""Performance metrics across the account hierarchy and month over month."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import DateWindow, next_month, date_or_today
from adtally.functions.ratios import named_ratios, percent, ratio
from adtally.functions.sums import to_money, sum_columns, sum_columns_or_zero
from adtally.operators.running import magnitude_bucket, with_running_totals
from adtally.schemas import MEASURES_SCHEMA, THRUPLAYS_COLUMN, VIDEO_VIEWS_COLUMN

# Maps each grain, from coarsest to finest, to the grouping column that it adds.
HIERARCHY_LEVELS = {
    "month": "month_year",
    "account": "account_id",
    "campaign": "campaign_id",
    "adset": "adset_id",
}


def rollup_monthly_metrics(ad_days: DataFrame) -> DataFrame:
    """Roll up monthly metrics at every hierarchy level. ``grain`` distinguishes subtotals from null IDs."""
    group_cols = list(HIERARCHY_LEVELS.values())
    measures = ("impressions", "clicks", "spend", "purchases", "purchase_value")
    ad_totals = ad_days.groupBy(*group_cols, "ad_id").agg(*sum_columns(*measures))
    grain_literals = ", ".join(f"'{grain}'" for grain in reversed(HIERARCHY_LEVELS))
    totals = ad_totals.groupingSets(
        [group_cols[: depth + 1] for depth in range(len(group_cols))], *group_cols
    ).agg(
        F.expr(f"array({grain_literals})[bit_count(grouping_id())] AS grain"),
        F.expr("count(DISTINCT ad_id) AS ads"),
        *sum_columns_or_zero(*measures),
    )
    return totals.select(
        "month_year",
        "grain",
        *group_cols[1:],
        "ads",
        *measures,
        *named_ratios("roas", "cpa", "cvr"),
    )


def compare_month_to_date(ad_days: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compare each account's month-to-date metrics with the same days of the previous month.

    The current period ends on ``as_of``, which defaults to today.
    """
    end_date = date_or_today(as_of)
    current = DateWindow(end_date.replace(day=1), end_date)
    prev_month = DateWindow.month_of(current.first - timedelta(days=1))
    previous = DateWindow(
        prev_month.first,
        min(prev_month.last, prev_month.first + (end_date - current.first)),
    )
    totals = (
        ad_days.where(current.holds() | previous.holds())
        .withColumn("is_current", current.holds())
        .groupBy("account_id")
        .agg(
            *(
                F.expr(
                    f"cast(nvl(sum({name}) FILTER (WHERE {condition}), 0) AS {MEASURES_SCHEMA[name]}) AS {prefix}{name}"
                )
                for prefix, condition in (
                    ("", "is_current"),
                    ("prev_", "NOT is_current"),
                )
                for name in ("spend", "purchases", "purchase_value")
            )
        )
    )
    return totals.select(
        "account_id",
        "spend",
        "purchases",
        "purchase_value",
        *named_ratios("roas"),
        "prev_spend",
        "prev_purchases",
        "prev_purchase_value",
        ratio("prev_purchase_value", "prev_spend").alias("prev_roas"),
        percent("spend", "prev_spend").alias("spend_index"),
    )


def decompose_roas_change(ad_days: DataFrame) -> DataFrame:
    """Decompose each account's month-over-month ROAS change into three additive effects.

    Account ROAS is the spend-weighted mean of campaign ROAS. ``rate_effect`` is the contribution of
    ROAS changes at the previous weights, ``mix_effect`` that of weight changes at the current ROAS,
    and ``turnover_effect`` that of campaigns that started or stopped. Only campaign-months with
    positive spend are included.
    """
    campaign_months = (
        ad_days.groupBy("account_id", "campaign_id", "month_year")
        .agg(*sum_columns_or_zero("spend", "purchase_value"))
        .where("spend > 0")
    )
    # Emit each campaign-month twice: as the current period, and as the next month's prior period.
    month_pairs = (
        campaign_months.withColumn("following", next_month())
        .selectExpr(
            "account_id",
            "campaign_id",
            """stack(2,
                month_year, double(spend), double(purchase_value), NULL, NULL,
                following,  NULL, NULL, double(spend), double(purchase_value)
            ) AS (month_year, cost, revenue, old_cost, old_revenue)""",
        )
        .groupBy("account_id", "campaign_id", "month_year")
        .agg(*sum_columns("cost", "revenue", "old_cost", "old_revenue"))
        .withColumn("shared", F.expr("cost IS NOT NULL AND old_cost IS NOT NULL"))
    )
    # The weights' denominators are constant within an account-month, so divide after aggregating.
    account_months = month_pairs.groupBy("account_id", "month_year").agg(
        *sum_columns("cost", "revenue", "old_cost", "old_revenue"),
        F.expr("count_if(shared) AS shared_campaigns"),
        F.expr("sum(if(shared, revenue, 0)) AS shared_revenue"),
        F.expr("sum(if(shared, old_revenue, 0)) AS shared_old_revenue"),
        F.expr("sum(if(shared, old_cost * revenue / cost, 0)) AS revenue_at_old_cost"),
    )
    return account_months.where("cost IS NOT NULL AND old_cost IS NOT NULL").selectExpr(
        "account_id",
        "month_year",
        "shared_campaigns",
        "revenue / cost AS roas",
        "old_revenue / old_cost AS prev_roas",
        "(revenue_at_old_cost - shared_old_revenue) / old_cost AS rate_effect",
        "shared_revenue / cost - revenue_at_old_cost / old_cost AS mix_effect",
        "(revenue - shared_revenue) / cost - (old_revenue - shared_old_revenue) / old_cost AS turnover_effect",
    )


def compute_video_rates(ad_days: DataFrame) -> DataFrame:
    """Compute monthly video ratios per ad, using the daily definitions so they are comparable with daily rows."""
    totals = ad_days.groupBy("month_year", "ad_id").agg(
        *sum_columns("impressions", "spend", VIDEO_VIEWS_COLUMN, THRUPLAYS_COLUMN)
    )
    rate_cols = named_ratios(
        "hook_rate",
        "hold_rate",
        "cost_per_hook",
        "completion_rate",
        video_basis="daily",
    )
    return totals.select("*", *rate_cols).withColumnsRenamed(
        {VIDEO_VIEWS_COLUMN: "views", THRUPLAYS_COLUMN: "thruplays"}
    )


def compute_frequency_saturation(
    ad_days: DataFrame, account_days: DataFrame
) -> DataFrame:
    """Aggregate each account's performance by daily ad frequency, in buckets of 0.25.

    ``band`` is null if the frequency is unknown, which the account report also encodes as 0.
    """
    measures = ("impressions", "spend", "clicks", "purchases", "purchase_value")
    daily_totals = ad_days.groupBy("account_id", "date_start").agg(
        F.expr("count(*) AS ad_days"), *sum_columns(*measures)
    )
    frequency_buckets = account_days.where("frequency > 0").select(
        "account_id",
        "date_start",
        to_money("floor(frequency * 4) * 0.25").alias("band"),
    )
    totals = (
        daily_totals.join(frequency_buckets, ["account_id", "date_start"], "left")
        .groupBy("account_id", "band")
        .agg(F.expr("count(*) AS dates"), *sum_columns_or_zero("ad_days", *measures))
    )
    return totals.select(
        "account_id",
        "band",
        "dates",
        "ad_days",
        "impressions",
        "spend",
        *named_ratios("cvr", "roas", "cpa"),
    )


def compute_spend_concentration(ad_days: DataFrame) -> DataFrame:
    """Compute each account's monthly spend concentration across ads with positive spend.

    ``ads_for_80`` is the minimum number of ads that cover 80 percent of spend. The ``concentration``
    column is the sum of squared spend shares (the Herfindahl index).
    """
    group_cols = ("account_id", "month_year")
    spend_distribution = (
        ad_days.groupBy(*group_cols, "ad_id")
        .agg(*sum_columns("spend"))
        .where("spend > 0")
        .groupBy(*group_cols, "spend")
        .agg(F.expr("count(*) AS ads"))
        .withColumn("outlay", to_money("spend * ads"))
    )
    cumulative = with_running_totals(
        spend_distribution,
        group_cols,
        -magnitude_bucket("spend"),
        [F.desc("spend")],
        ["outlay"],
    )
    # Scale by 5 so that the comparison with the 80 percent (4/5) threshold is exact.
    shortfall = to_money("greatest(4 * outlay_total - 5 * outlay_before, 0)")
    ads_needed_sql = "least(ads, (short + 5 * spend - 0.01) div (5 * spend))"
    return (
        cumulative.withColumn("short", shortfall)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(ads) AS ads"),
            to_money("sum(outlay)").alias("spend"),
            ratio("max(spend)", "sum(outlay)").alias("top_share"),
            F.expr(f"sum({ads_needed_sql}) AS ads_for_80"),
            F.expr(
                "sum(ads * pow(double(spend) / double(outlay_total), 2)) AS concentration"
            ),
        )
    )
