"""Budget proposals that reallocate each account's spend toward its highest-revenue campaigns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import filter_to_month, date_or_today
from adtally.functions.literals import Number, decimal_literal, exact
from adtally.functions.sums import sum_columns
from adtally.operators.lookup import join_lookup
from adtally.operators.running import magnitude_bucket, with_running_totals
from adtally.workspace import checkpoint_dataframe


def reallocate_budgets(
    ad_days: DataFrame,
    as_of: date | None = None,
    lower: Number = "0.5",
    upper: Number = "2",
) -> DataFrame:
    """Allocate each account's spend in the month of ``as_of`` in proportion to its campaigns' revenue.

    A ``budget`` is the campaign's revenue times a per-account factor, clamped between ``lower`` and
    ``upper`` times its spend. The account's total budget is piecewise linear in that factor, with a
    breakpoint wherever a campaign leaves its floor or reaches its ceiling. Running totals over the
    breakpoints locate the segment where the total equals the account's spend, so the factor is solved
    in closed form rather than by iterative search.
    """
    if not 0 < exact(lower) <= 1 <= exact(upper):
        raise ValueError(
            f"the limits must satisfy 0 < lower <= 1 <= upper, got {lower} and {upper}"
        )
    floor, ceiling = (
        f"cast(spend * {decimal_literal(limit)} AS decimal(24,6))"
        for limit in (lower, upper)
    )
    campaigns = checkpoint_dataframe(
        filter_to_month(ad_days, date_or_today(as_of))
        .where("account_id IS NOT NULL AND campaign_id IS NOT NULL")
        .groupBy("account_id", "campaign_id")
        .agg(*sum_columns("spend", "purchase_value"))
        .where("spend > 0 AND purchase_value > 0")
    )
    # ``room`` is the spend left to allocate once every campaign has received its floor.
    breakpoints = campaigns.selectExpr(
        "account_id",
        f"""stack(2,
            double({floor}) / double(purchase_value),   -{floor},  purchase_value,  spend - {floor},
            double({ceiling}) / double(purchase_value), {ceiling}, -purchase_value, NULL
        ) AS (factor, fixed, slope, room)""",
    )
    amount_columns = ["fixed", "slope", "room"]
    distinct_breakpoints = breakpoints.groupBy("account_id", "factor").agg(
        *sum_columns(*amount_columns)
    )
    segments = with_running_totals(
        distinct_breakpoints,
        ["account_id"],
        magnitude_bucket("factor"),
        ["factor"],
        amount_columns,
    )
    # The target segment starts at the last breakpoint where the total budget does not exceed the account's spend.
    factors = (
        segments.selectExpr(
            "account_id",
            "factor",
            "double(room_total - fixed_before - fixed) AS unspent",
            "double(slope_before + slope) AS slope",
        )
        .where("slope * factor <= unspent")
        .groupBy("account_id")
        .agg(
            F.expr("max_by(nvl(try_divide(unspent, slope), factor), factor) AS factor")
        )
    )
    budget = f"least(greatest(double(purchase_value) * factor, double({floor})), double({ceiling})) AS budget"
    return join_lookup(campaigns, factors, "account_id").selectExpr(
        *campaigns.columns, budget
    )
