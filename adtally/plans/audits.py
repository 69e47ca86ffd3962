"""Queries that audit the loads, the stored facts and the platform's restatements."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.analysis import deliveries, integrity, revisions
from adtally.operators.records import ad_records
from adtally.plans import LAST_LANDED_DAY, LAST_STORED_DAY
from adtally.schemas import AD_KEY, AD_RECORD_SCHEMA
from adtally.sources.tables import Tables


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every page of each ad report landed and is readable, and report row counts."""
    return deliveries.check_page_completeness(Tables(spark, data_dir).read("ad_pages"))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data each run delivered and where a strict load would have failed."""
    tables = Tables(spark, data_dir)
    return deliveries.outcomes(
        tables.read("load_runs"), tables.read("ad_feed"), tables.read("account_feed")
    )


def run_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's dates that no run fetched after the day ended, for backfill planning."""
    return deliveries.find_coverage_gaps(Tables(spark, data_dir).read("load_runs"))


def backfill_plan(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_LANDED_DAY
) -> DataFrame:
    """Compute the lookback each affected account needs to backfill all gaps and incomplete reports in one run."""
    tables = Tables(spark, data_dir)
    report_completeness = deliveries.check_report_completeness(
        tables.read("ad_pages"), tables.read("account_pages")
    )
    return deliveries.plan_backfills(
        tables.read("load_runs"), report_completeness, as_of
    )


def column_overflow_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that would overflow the dashboard database's narrower column types."""
    return integrity.find_overflows(
        ad_records(Tables(spark, data_dir).ad_rows()), AD_RECORD_SCHEMA, AD_KEY
    )


def summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale dashboard metrics, with their stored and recomputed values."""
    tables = Tables(spark, data_dir)
    return integrity.find_stale_metrics(
        tables.ad_days(), tables.account_days(), tables.read("stored_summary")
    )


def unsettled_ad_days(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_STORED_DAY
) -> DataFrame:
    """Find account-days whose ad rows left the lookback window before late-arriving purchases were fetched."""
    return integrity.unsettled(Tables(spark, data_dir).ad_days(), as_of)


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ad upsert and return the outcome for each incoming ad-day."""
    tables = Tables(spark, data_dir)
    return integrity.preview_upsert(tables.read("ad_feed"), tables.ad_days())


def overlapping_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ad rows with overlapping periods, which are double-counted in monthly sums."""
    return integrity.find_overlapping_periods(Tables(spark, data_dir).ad_days())


def withdrawn_ad_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ad-days that later runs requested but the source no longer returned."""
    tables = Tables(spark, data_dir)
    return integrity.find_source_deletions(
        tables.ad_days(), tables.read("load_runs"), tables.ad_rows()
    )


def impression_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile account-level daily impressions with the sum of ad-level impressions."""
    tables = Tables(spark, data_dir)
    return integrity.reconcile_impressions(tables.ad_days(), tables.account_days())


def restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every restatement the platform made to an ad-day between two fetches."""
    return revisions.find_restatements(Tables(spark, data_dir).read("ad_feed"))


def lookback_loss(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = (0, 1, 3, 7, 14, 28)
) -> DataFrame:
    """Compute the late-arriving spend and revenue that each lookback window would miss."""
    return revisions.compute_lookback_losses(
        Tables(spark, data_dir).ad_rows(), lookbacks
    )


def totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time monthly totals and champion counts as of the end of each fetch day."""
    return revisions.compute_totals_by_fetch_day(Tables(spark, data_dir).ad_rows())
