"""Reports on the raw action arrays, including the action types that the load does not store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import with_month
from adtally.functions.parsing import action_value, parse_decimal_or_zero
from adtally.functions.ratios import percent
from adtally.functions.sums import to_money, sum_columns
from adtally.operators.arrivals import get_latest_records
from adtally.operators.reports import AD_REPORT
from adtally.schemas import AD_KEY, MONEY_TYPE

# Maps each funnel step, from click to purchase, to its action type.
FUNNEL_STEPS = {
    "link_clicks": "link_click",
    "landings": "landing_page_view",
    "carts": "add_to_cart",
    "checkouts": "initiate_checkout",
    "purchases": "purchase",
}
FUNNEL_RATES = {
    "landing_rate": ("landings", "link_clicks"),
    "cart_rate": ("carts", "landings"),
    "checkout_rate": ("checkouts", "carts"),
    "close_rate": ("purchases", "checkouts"),
    "conversion_rate": ("purchases", "link_clicks"),
}


def action_count(action_type: str) -> str:
    """Return SQL for a raw row's count of ``action_type``, or 0 if it is missing or malformed."""
    raw_count_sql = action_value("actions", f"'{action_type}'")
    return f"bigint({parse_decimal_or_zero(raw_count_sql)})"


def aggregate_action_types(raw_ads: DataFrame) -> DataFrame:
    """Aggregate counts and values by month and action type, using the latest fetch of each ad-day."""
    latest_rows = with_month(
        get_latest_records(
            AD_REPORT.valid_rows(raw_ads, "actions", "action_values"), AD_KEY
        )
    )
    action_types_sql = "array_union(nvl(actions.action_type, array()), nvl(action_values.action_type, array()))"
    exploded_actions = (
        latest_rows.selectExpr("*", f"explode({action_types_sql}) AS action_type")
        .where("action_type IS NOT NULL")
        .selectExpr(
            "month_year",
            "action_type",
            "ad_id",
            f"{action_value('actions', 'action_type')} AS count_text",
            f"{action_value('action_values', 'action_type')} AS value_text",
        )
    )
    return exploded_actions.groupBy("month_year", "action_type").agg(
        F.expr("count(*) AS ad_days"),
        F.expr("count(DISTINCT ad_id) AS ads"),
        F.expr(f"sum(bigint({parse_decimal_or_zero('count_text')})) AS action_count"),
        to_money(
            f"sum(cast({parse_decimal_or_zero('value_text')} AS {MONEY_TYPE}))"
        ).alias("action_value"),
    )


def compute_conversion_funnel(raw_ads: DataFrame) -> DataFrame:
    """Compute each campaign's monthly funnel counts and conversion percentages, from link click to purchase."""
    count_exprs = (
        f"{action_count(action_type)} AS {step}"
        for step, action_type in FUNNEL_STEPS.items()
    )
    valid_rows = AD_REPORT.valid_rows(
        raw_ads, f"struct({', '.join(count_exprs)}) AS steps"
    )
    latest_rows = with_month(get_latest_records(valid_rows, AD_KEY)).select(
        "month_year", "campaign_id", "steps.*"
    )
    totals = latest_rows.groupBy("month_year", "campaign_id").agg(
        *sum_columns(*FUNNEL_STEPS)
    )
    return totals.withColumns(
        {rate: percent(*steps) for rate, steps in FUNNEL_RATES.items()}
    )
