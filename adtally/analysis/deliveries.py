"""Ingestion audits: page completeness, row validity and date coverage."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import DEFAULT_DAYS_BACK, date_or_today, utc_date
from adtally.functions.sums import sum_columns
from adtally.operators.pages import with_page_metadata
from adtally.operators.reports import ACCOUNT_REPORT, AD_REPORT
from adtally.schemas import AD_KEY, POSITION_COLUMNS


def check_page_completeness(pages: DataFrame) -> DataFrame:
    """Count each run's pages and rows, and check whether the run is ``complete``.

    A run is complete if all its pages are present and readable, and the final one is marked as last.
    Page bodies are reduced to metadata before aggregation, so they are never shuffled.
    """
    distinct_pages = (
        with_page_metadata(pages)
        .groupBy("run_id", "page", "row_count", "is_last")
        .count()
    )
    return distinct_pages.groupBy("run_id").agg(
        F.expr("count(*) AS page_count"),
        F.expr("sum(count - 1) AS repeats"),
        F.expr("count_if(row_count IS NULL) AS unreadable"),
        F.expr("nvl(sum(row_count), 0) AS row_count"),
        F.expr(
            """min(page) = 1 AND max(page) = count(*)
               AND every(row_count IS NOT NULL) AND max_by(is_last, page) AS complete"""
        ),
    )


def check_report_completeness(
    ad_pages: DataFrame, account_pages: DataFrame
) -> DataFrame:
    """Run :func:`check_page_completeness` on both reports and union the results with a ``report`` column."""
    ad_completeness = check_page_completeness(ad_pages).select(
        F.lit(AD_REPORT.name).alias("report"), "*"
    )
    return ad_completeness.union(
        check_page_completeness(account_pages).select(F.lit(ACCOUNT_REPORT.name), "*")
    )


def outcomes(runs: DataFrame, raw_ads: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Return row counts for each run that landed as a feed, and the check a strict load would have failed, if any."""
    ad_counts = (
        AD_REPORT.screen(raw_ads)
        .selectExpr(*POSITION_COLUMNS, *AD_KEY, "is_valid")
        .groupBy("run_id", *AD_KEY, "is_valid")
        .agg(F.expr("count(DISTINCT page, pos) AS ad_rows"))
        .groupBy("run_id")
        .agg(
            *sum_columns("ad_rows"),
            F.expr("sum(if(is_valid, 0, ad_rows)) AS bad_ad_rows"),
            F.expr("count_if(is_valid AND ad_rows > 1) AS repeated_ad_keys"),
        )
    )
    account_counts = (
        ACCOUNT_REPORT.screen(raw_accounts)
        .selectExpr(*POSITION_COLUMNS, "is_valid")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS account_rows"),
            F.expr("count_if(NOT is_valid) AS bad_account_rows"),
        )
    )
    count_columns = [
        "ad_rows",
        "account_rows",
        "bad_ad_rows",
        "bad_account_rows",
        "repeated_ad_keys",
    ]
    run_counts = (
        runs.where("landed_as = 'feed'")
        .join(ad_counts, "run_id", "left")
        .join(account_counts, "run_id", "left")
    )
    return run_counts.fillna(0, count_columns).selectExpr(
        "run_id",
        "request_account_id",
        *count_columns,
        """CASE WHEN bad_ad_rows > 0 THEN 'ads_invalid'
                WHEN bad_account_rows > 0 THEN 'account_invalid'
                WHEN ad_rows = 0 AND account_rows = 0 THEN 'empty'
                WHEN ad_rows = 0 OR account_rows = 0 THEN 'one_sided'
                ELSE 'ok' END AS outcome""",
    )


def with_run_window(runs: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``run_day``, the bounds of each run's requested date window.

    They are epoch days rather than dates, so a large ``days_back`` cannot overflow them.
    """
    with_run_day = runs.withColumn(
        "run_day", F.unix_date(utc_date("started_at")).cast("bigint")
    )
    return with_run_day.withColumn(
        "first_day", F.expr(f"run_day - nvl(days_back, {DEFAULT_DAYS_BACK})")
    )


def find_coverage_gaps(runs: DataFrame) -> DataFrame:
    """Find the date ranges between an account's runs that no run fetched after the day had ended.

    A run does not cover its own, partial day. Runs are first reduced to the longest window per account and day.
    """
    run_windows = (
        with_run_window(runs)
        .where("first_day < run_day")
        .groupBy("request_account_id", "run_day")
        .agg(F.expr("min(first_day) AS first_day"))
    )
    later_runs_window = (
        Window.partitionBy("request_account_id")
        .orderBy(F.desc("run_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        run_windows.withColumn(
            "covered_again", F.min("first_day").over(later_runs_window)
        )
        .where("covered_again > run_day")
        .selectExpr(
            "request_account_id",
            "date_from_unix_date(run_day) AS gap_start",
            "date_from_unix_date(covered_again - 1) AS gap_end",
            "int(covered_again - run_day) AS gap_days",
        )
    )


def plan_backfills(
    runs: DataFrame, completeness: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the ``days_back`` that one run on ``as_of`` (default today) needs to backfill all of an account's gaps.

    ``completeness`` is the output of :func:`check_report_completeness`. A run with any incomplete report
    does not count as covering its dates. Runs after ``as_of`` are ignored.
    """
    as_of_date = date_or_today(as_of)
    eligible_runs = runs.where(utc_date("started_at") <= as_of_date).join(
        completeness.where("NOT complete"), "run_id", "left_anti"
    )
    return (
        find_coverage_gaps(eligible_runs)
        .groupBy("request_account_id")
        .agg(
            F.expr("count(*) AS gaps"),
            F.expr("sum(gap_days) AS missing_days"),
            F.expr("min(gap_start) AS first_missing"),
            F.expr(f"datediff(DATE'{as_of_date}', min(gap_start)) AS days_back"),
        )
    )
