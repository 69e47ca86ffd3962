"""Daily fact records: the latest typed row of each reported day, with its derived columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import month_key, with_month
from adtally.functions.ratios import daily_ratios
from adtally.functions.sums import to_money
from adtally.operators.arrivals import get_latest_records
from adtally.operators.creators import Roster
from adtally.operators.reports import REPORTED_AMOUNTS
from adtally.schemas import ACCOUNT_KEY, AD_KEY


def with_derived_columns(ad_days: DataFrame, roster: Roster | None = None) -> DataFrame:
    """Add the month key, the daily ratios, ``video_view`` and, given a roster, the creator tags."""
    derived_columns = {
        "month_year": month_key(),
        "video_view": F.expr("video_watched_actions"),
        **daily_ratios(),
    }
    return (roster.tag(ad_days) if roster else ad_days).withColumns(derived_columns)


def with_derived_report_columns(
    typed: DataFrame, roster: Roster | None = None
) -> DataFrame:
    """Apply :func:`with_derived_columns` using the unrounded reported amounts, then round the amounts to cents."""
    unrounded_df = typed.drop(*REPORTED_AMOUNTS.values()).withColumnsRenamed(
        REPORTED_AMOUNTS
    )
    rounded_amounts = {name: to_money(name) for name in REPORTED_AMOUNTS.values()}
    return with_derived_columns(unrounded_df, roster).withColumns(rounded_amounts)


def ad_records(typed: DataFrame, roster: Roster | None = None) -> DataFrame:
    """Return the latest record per ad-day. Deduplicating first avoids computing ratios and tags for superseded rows."""
    return with_derived_report_columns(get_latest_records(typed, AD_KEY), roster)


def account_records(typed: DataFrame) -> DataFrame:
    """Return the latest record per account-day. ``date_stop`` is not part of the deduplication key here."""
    return with_month(get_latest_records(typed, ACCOUNT_KEY))
