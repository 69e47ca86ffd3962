"""Queries for each ingestion stage, from landed pages and raw rows to daily records."""

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.dates import DateWindow
from adtally.operators.arrivals import deduplicate_deliveries
from adtally.operators.records import (
    account_records,
    ad_records,
    with_derived_report_columns,
)
from adtally.operators.reports import ACCOUNT_REPORT, AD_REPORT, Report
from adtally.schemas import (
    ACCOUNT_RECORD_SCHEMA,
    AD_RECORD_SCHEMA,
    DAILY_RATIOS_SCHEMA,
    MEASURES_SCHEMA,
    POSITION_COLUMNS,
)
from adtally.sinks.quarantine import Quarantine
from adtally.sources.landing import Landing
from adtally.sources.tables import Tables
from adtally.workspace import new_work_folder


def _scan(
    tables: Tables, report: Report, account: str | None, window: DateWindow | None
) -> DataFrame:
    work_dir = new_work_folder(tables.spark, "scan")
    landing = Landing(tables.spark, f"{work_dir}/landing")
    landing.land(report, tables.read(f"{report.name}_pages"))
    return landing.scan(
        report, Quarantine(tables.spark, f"{work_dir}/quarantine"), account, window
    )


def _validate(tables: Tables, report: Report, strict: bool) -> DataFrame:
    quarantine = Quarantine(tables.spark, new_work_folder(tables.spark, "quarantine"))
    quarantine.validate(report, tables.read(f"{report.name}_feed"), strict)
    return quarantine.rows(report)


def scan_ad_pages(
    spark: SparkSession,
    data_dir: str,
    account: str | None = None,
    window: DateWindow | None = None,
) -> DataFrame:
    """Read raw ad report rows from landed JSON pages, quarantining malformed pages."""
    return _scan(Tables(spark, data_dir), AD_REPORT, account, window)


def scan_account_pages(
    spark: SparkSession,
    data_dir: str,
    account: str | None = None,
    window: DateWindow | None = None,
) -> DataFrame:
    """Read raw account report rows from landed JSON pages, quarantining malformed pages."""
    return _scan(Tables(spark, data_dir), ACCOUNT_REPORT, account, window)


def validate_ad_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid raw ad rows and return them with all fields that failed validation."""
    invalid_df = _validate(Tables(spark, data_dir), AD_REPORT, strict)
    return invalid_df.select(
        *POSITION_COLUMNS, "request_account_id", "ad_id", "bad_fields"
    )


def validate_account_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid raw account rows and return them with all fields that failed validation."""
    invalid_df = _validate(Tables(spark, data_dir), ACCOUNT_REPORT, strict)
    return invalid_df.select(*POSITION_COLUMNS, "request_account_id", "bad_fields")


def ad_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven measures and outbound CTR for each valid, deduplicated raw ad row."""
    return deduplicate_deliveries(
        Tables(spark, data_dir)
        .ad_rows()
        .select(*POSITION_COLUMNS, *MEASURES_SCHEMA, "outbound_ctr")
    )


def ad_daily_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six daily ratios for each valid, deduplicated raw ad row."""
    return deduplicate_deliveries(
        with_derived_report_columns(Tables(spark, data_dir).ad_rows()).select(
            *POSITION_COLUMNS, *DAILY_RATIOS_SCHEMA
        )
    )


def ad_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each reported ad-day, with measures, ratios, creator tags and month key."""
    tables = Tables(spark, data_dir)
    return ad_records(tables.ad_rows(), tables.roster()).select(*AD_RECORD_SCHEMA)


def account_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each reported account-day."""
    return account_records(Tables(spark, data_dir).account_rows()).select(
        *ACCOUNT_RECORD_SCHEMA
    )
