"""Integrity checks on the stored facts: load dry runs and discrepancies in the monthly aggregates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.analysis.deliveries import with_run_window
from adtally.functions.dates import (
    DEFAULT_DAYS_BACK,
    EPOCH,
    DateWindow,
    collect_distinct_dates,
    fetch_lag_days,
)
from adtally.functions.parsing import parse_date
from adtally.functions.sums import to_money, sum_columns, sum_columns_or_zero
from adtally.operators.arrivals import KEY_HASH, get_latest_records, with_key_hash
from adtally.operators.lookup import join_lookup
from adtally.operators.reports import AD_REPORT
from adtally.operators.rollups import monthly_summary
from adtally.operators.running import with_running_totals
from adtally.schemas import (
    ACCOUNT_KEY,
    AD_KEY,
    IDENTITY_COLUMNS,
    MEASURES_SCHEMA,
    MONEY_TYPE,
    RATE_TYPE,
    SUMMARY_MEASURES_SCHEMA,
    Schema,
)
from adtally.workspace import checkpoint_dataframe

# Value ranges of the dashboard database's narrow columns: rates have four integer digits, money
# has ten, and some counts are 32-bit integers. Both bounds are exclusive.
TYPE_BOUNDS = {RATE_TYPE: (-(10**4), 10**4), MONEY_TYPE: (-(10**10), 10**10)}
COUNT_BOUNDS = dict.fromkeys(
    ("purchases", "total_purchases", "champion_ads_count"), (-(2**31) - 1, 2**31)
)

# Wide enough for any metric that is compared or reported.
METRIC_TYPE = "decimal(22,4)"


def find_overflows(
    df: DataFrame, schema: Schema, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row for each value in the columns of ``schema`` that would overflow in the dashboard database."""
    overflow_exprs = [
        f"'{name}', if({name} <= {bounds[0]} OR {name} >= {bounds[1]}, cast({name} AS {METRIC_TYPE}), NULL)"
        for name, data_type in schema.items()
        if (bounds := COUNT_BOUNDS.get(name) or TYPE_BOUNDS.get(data_type))
    ]
    unpivoted = df.selectExpr(
        *key_columns,
        f"stack({len(overflow_exprs)}, {', '.join(overflow_exprs)}) AS (column_name, amount)",
    )
    return unpivoted.where("amount IS NOT NULL")


def find_stale_metrics(
    ad_days: DataFrame, account_days: DataFrame, summary: DataFrame
) -> DataFrame:
    """Dry-run the refresh and return each dashboard metric that is incorrect or missing in ``summary``."""
    metrics_sql = ", ".join(SUMMARY_MEASURES_SCHEMA)
    recomputed = monthly_summary(ad_days, account_days).selectExpr(
        "month_year", f"struct({metrics_sql}) AS new"
    )
    stored = summary.selectExpr("month_year", f"struct({metrics_sql}) AS old")
    stack_exprs = (
        f"'{name}', cast(old.{name} AS {METRIC_TYPE}), cast(new.{name} AS {METRIC_TYPE})"
        for name in SUMMARY_MEASURES_SCHEMA
    )
    comparison = recomputed.join(stored, "month_year", "left").selectExpr(
        "month_year",
        f"stack({len(SUMMARY_MEASURES_SCHEMA)}, {', '.join(stack_exprs)}) AS (measure, stored, fresh)",
        "old IS NULL AS month_missing",
    )
    return comparison.where("NOT stored <=> fresh")


def unsettled(
    ad_days: DataFrame, as_of: date | None = None, settle_days: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Find each account's dates whose stored ad rows may be missing late-arriving purchases.

    These rows were last fetched fewer than ``settle_days`` days after their date, and by ``as_of``
    (default today) they fall outside a lookback window of that length. ``partial_days`` counts those fetched
    before their day had ended. Only a backfill can complete these rows.
    """
    before_lookback = ad_days.where(
        f"date_start < DATE'{DateWindow.lookback(settle_days, as_of).first}'"
    )
    unsettled_rows = before_lookback.withColumn("lag", fetch_lag_days()).where(
        f"lag < {settle_days:d}"
    )
    return unsettled_rows.groupBy(*ACCOUNT_KEY).agg(
        F.expr("count(*) AS ad_days"),
        F.expr("count_if(lag <= 0) AS partial_days"),
        F.expr("min(lag) AS shortest_lag"),
        *sum_columns_or_zero("spend", "purchase_value"),
    )


def preview_upsert(raw_ads: DataFrame, ad_days: DataFrame) -> DataFrame:
    """Dry-run the ad upsert and return its effect on each incoming ad-day, with spend and purchase value deltas.

    The feed's distinct dates are collected first to avoid scanning the rest of the stored history.
    """
    incoming_dates = collect_distinct_dates(
        raw_ads.select("date_start").distinct(), parse_date("date_start")
    )
    target_rows = ad_days.where(
        F.col("date_start").isin([F.expr(f"DATE'{day}'") for day in incoming_dates])
    )

    compared_columns_sql = ", ".join(
        [*IDENTITY_COLUMNS, "ad_created_time", *MEASURES_SCHEMA, "outbound_ctr"]
    )
    join_keys = [KEY_HASH, *AD_KEY]
    incoming = get_latest_records(AD_REPORT.valid_rows(raw_ads), AD_KEY).selectExpr(
        *join_keys, "fetched_at", f"struct({compared_columns_sql}) AS new"
    )
    stored = with_key_hash(target_rows, AD_KEY).selectExpr(
        *join_keys, "fetched_at AS stored_at", f"struct({compared_columns_sql}) AS old"
    )
    effect = F.expr("""CASE WHEN old IS NULL THEN 'insert'
                WHEN stored_at > fetched_at THEN 'stale'
                WHEN old = new THEN 'same'
                ELSE 'update' END""")
    deltas = (
        to_money(f"if(effect = 'stale', 0, new.{name} - nvl(old.{name}, 0))").alias(
            delta_name
        )
        for name, delta_name in (
            ("spend", "spend_delta"),
            ("purchase_value", "value_delta"),
        )
    )
    return (
        incoming.join(stored, join_keys, "left")
        .withColumn("effect", effect)
        .select(*AD_KEY, "effect", *deltas)
    )


def find_overlapping_periods(ad_days: DataFrame) -> DataFrame:
    """Find rows whose periods overlap other rows of the same ad and are therefore double-counted.

    A sweep line avoids comparing rows pairwise: each period emits a start and an end event, and the per-ad
    running counts at those two events give its overlaps. Only ads with a multi-day period are checked.
    """
    candidate_ads = ad_days.where("date_stop > date_start").select("ad_id").distinct()
    periods = join_lookup(
        ad_days.where("date_stop >= date_start"),
        candidate_ads,
        "ad_id",
        how="left_semi",
    )
    events = checkpoint_dataframe(periods.select(*AD_KEY, "spend")).selectExpr(
        "*",
        "stack(2, unix_date(date_start), true, unix_date(date_stop) + 1, false) AS (day, opens)",
    )
    # End events are exclusive and sort before same-day start events, so adjacent periods do not overlap.
    event_keys = ["ad_id", "day", "opens"]
    running_window = Window.partitionBy("ad_id").orderBy("day", "opens")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    running_counts = (
        events.groupBy(*event_keys)
        .count()
        .withColumns(
            {
                "opened": F.expr("sum(if(opens, count, 0))").over(running_window),
                "closed": F.expr("sum(if(opens, 0, count))").over(running_window),
                "next_day": F.lead("day").over(running_window),
            }
        )
        .withColumn(
            "days_shared",
            F.expr("sum(if(opened - closed > 1, next_day - day, 0))").over(
                preceding_window
            ),
        )
    )
    return (
        events.join(running_counts, event_keys)
        .groupBy(*AD_KEY)
        .agg(
            F.expr("sum(if(opens, -closed, opened)) - 1 AS other_rows"),
            F.expr("sum(if(opens, -days_shared, days_shared)) AS shared_days"),
            F.expr("max(spend) AS spend"),
        )
        .where("other_rows > 0")
    )


def find_source_deletions(
    ad_days: DataFrame, runs: DataFrame, ad_rows: DataFrame
) -> DataFrame:
    """Find stored ad-days that later runs requested but the source no longer returned. Upserts never delete them."""
    feed_runs = with_run_window(runs.where("landed_as = 'feed'"))
    date_window = _common_date_window(ad_days, feed_runs)
    fetch_keys = ["account_id", "date_start", "fetched"]
    # Treat a null fetch time as earlier than any other timestamp.
    stored = ad_days.where(date_window.holds()).selectExpr(
        *AD_KEY,
        "account_id",
        "spend",
        f"nvl(unix_micros(fetched_at), {-(2**62)}) AS fetched",
    )
    requested_again = join_lookup(
        stored,
        _count_later_runs(stored.select(*fetch_keys), feed_runs, date_window),
        *fetch_keys,
        how="inner",
    )
    latest_fetches = (
        ad_rows.where(date_window.holds())
        .groupBy(*AD_KEY)
        .agg(F.expr("max(unix_micros(fetched_at)) AS refetched"))
    )
    missing = requested_again.join(latest_fetches, list(AD_KEY), "left").where(
        "refetched IS NULL OR refetched <= fetched"
    )
    return missing.select(*AD_KEY, "account_id", "spend", "asking_runs")


def _common_date_window(ad_days: DataFrame, runs: DataFrame) -> DateWindow:
    """Return the intersection of the stored and requested date ranges, so that other dates need not be read."""
    stored_bounds = ad_days.selectExpr(
        "nvl(unix_date(min(date_start)), 0)", "nvl(unix_date(max(date_start)), 0)"
    )
    requested_bounds = runs.where("first_day <= run_day").selectExpr(
        "nvl(min(first_day), 0)", "nvl(max(run_day), 0)"
    )
    start_days, end_days = zip(*stored_bounds.union(requested_bounds).collect())
    return DateWindow(
        EPOCH + timedelta(days=max(start_days)), EPOCH + timedelta(days=min(end_days))
    )


def _count_later_runs(
    fetches: DataFrame, runs: DataFrame, date_window: DateWindow
) -> DataFrame:
    """For each account, date and fetch time, count the later runs that requested that date.

    Joining rows to runs would fan out for a large account with many runs. Instead, fetches and runs
    are unioned, and the runs are counted with a running total per account and date, newest first.
    """
    clamped_bounds = {
        "first_day": F.expr(
            f"greatest(first_day, unix_date(DATE'{date_window.first}'))"
        ),
        "last_day": F.expr(f"least(run_day, unix_date(DATE'{date_window.last}'))"),
    }
    requests = (
        runs.withColumns(clamped_bounds)
        .where("first_day <= last_day")
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS day")
        .selectExpr(
            "request_account_id AS account_id",
            "date_from_unix_date(day) AS date_start",
            "unix_micros(started_at) AS fetched",
            "1L AS runs",
        )
    )
    events = (
        requests.unionByName(
            fetches.where("account_id IS NOT NULL").selectExpr("*", "0L AS runs")
        )
        .groupBy(*fetches.columns)
        .agg(*sum_columns("runs"))
    )
    hour_bucket = F.expr("-(fetched div 3600000000)")
    running_counts = with_running_totals(
        events, ACCOUNT_KEY, hour_bucket, [F.desc("fetched")], ["runs"]
    )
    return running_counts.where("runs_before > 0").selectExpr(
        *fetches.columns, "runs_before AS asking_runs"
    )


def reconciliation_status_sql(ad_value_sql: str, account_value_sql: str) -> str:
    """Return SQL for the reconciliation status of the two reports' values. Null means a report has no rows."""
    return f"""CASE WHEN {account_value_sql} IS NULL THEN 'ads_only'
                    WHEN {ad_value_sql} IS NULL THEN 'account_only'
                    WHEN {ad_value_sql} = {account_value_sql} THEN 'equal'
                    ELSE 'differs' END"""


def reconcile_impressions(ad_days: DataFrame, account_days: DataFrame) -> DataFrame:
    """Compare each account's reported daily impressions with the sum over its ads."""
    ad_impressions = ad_days.selectExpr(
        *ACCOUNT_KEY, "nvl(impressions, 0) AS ad_impressions"
    )
    account_impressions = account_days.selectExpr(
        *ACCOUNT_KEY, "nvl(impressions, 0) AS account_impressions"
    )
    return (
        ad_impressions.unionByName(account_impressions, allowMissingColumns=True)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.expr("count(ad_impressions) AS ad_rows"),
            *sum_columns("ad_impressions", "account_impressions"),
        )
        .selectExpr(
            "*",
            "account_impressions - ad_impressions AS gap",
            f"{reconciliation_status_sql('ad_impressions', 'account_impressions')} AS status",
        )
    )
