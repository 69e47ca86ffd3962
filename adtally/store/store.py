"""The store: two daily fact tables, the monthly summary computed from them, the roster and a quarantine."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.files import Folder
from adtally.functions.dates import date_or_today
from adtally.operators.conform import conform_to_schema
from adtally.operators.creators import Roster
from adtally.operators.records import with_derived_columns
from adtally.operators.rollups import monthly_summary
from adtally.schemas import (
    ACCOUNT_DAY_SCHEMA,
    ACCOUNT_KEY,
    AD_DAY_SCHEMA,
    AD_KEY,
    ARRIVAL_SCHEMA,
    EXPORTED_AD_DAY_SCHEMA,
    MEASURES_SCHEMA,
    MONEY_TYPE,
    POSITION_COLUMNS,
    ROSTER_SCHEMA,
    SUMMARY_SCHEMA,
)
from adtally.sinks.quarantine import Quarantine
from adtally.sinks.table import Table, TableSpec
from adtally.workspace import run_concurrently

AUDIT_DEFAULTS = {"id": "uuid()", "created_at": "now()", "updated_at": "now()"}

# Fact tables store each row's exact arrival position, so the result is independent of load order.
AD_TABLE = TableSpec(
    "ad_days",
    {**AD_DAY_SCHEMA, **ARRIVAL_SCHEMA},
    AD_KEY,
    dated_by="date_start",
    defaults={**AUDIT_DEFAULTS, **dict.fromkeys(MEASURES_SCHEMA, "0")},
    primary_key="id",
    required=("id", *AD_KEY),
)
ACCOUNT_TABLE = TableSpec(
    "account_days",
    {**ACCOUNT_DAY_SCHEMA, **ARRIVAL_SCHEMA},
    ACCOUNT_KEY,
    dated_by="date_start",
    defaults=AUDIT_DEFAULTS,
    primary_key="id",
    required=("id", *ACCOUNT_KEY, "date_stop"),
)
SUMMARY_TABLE = TableSpec(
    "monthly_summary",
    SUMMARY_SCHEMA,
    ("month_year",),
    defaults=AUDIT_DEFAULTS,
    primary_key="id",
    required=("id", "month_year"),
)
ROSTER_TABLE = TableSpec(
    "roster", ROSTER_SCHEMA, ("priority",), required=("priority", "alias")
)


class Store:
    """The tables under ``root``. Instances hold no data, so a new one can resume where another stopped.

    ``grain`` sets the partition granularity of newly created fact tables. Compaction and deletes rewrite whole
    partitions, so ``"month"`` only suits a store that is loaded in bulk rather than daily.
    """

    def __init__(self, spark: SparkSession, root: str, grain: str = "day"):
        self.spark = spark
        self.root = Folder(spark, root).absolute()
        self.grain = grain
        self.ad_table = Table(spark, self.root, AD_TABLE, grain)
        self.account_table = Table(spark, self.root, ACCOUNT_TABLE, grain)
        self.summary_table = Table(spark, self.root, SUMMARY_TABLE)
        self.tables = (self.ad_table, self.account_table, self.summary_table)
        self.roster_table = Table(spark, self.root, ROSTER_TABLE)
        self.quarantine = Quarantine(spark, f"{self.root}/quarantine")

    def set_up(
        self,
        ad_days: DataFrame | None = None,
        account_days: DataFrame | None = None,
        summary: DataFrame | None = None,
        roster: Roster | None = None,
    ) -> None:
        """Create any missing tables and insert the exported rows whose keys are not yet present.

        Inserted rows keep all their values, including ids and audit timestamps, and gain the derived
        columns. Existing rows are left unchanged, so setup is idempotent.
        """
        if ad_days is not None:
            exported_df = conform_to_schema(
                ad_days, EXPORTED_AD_DAY_SCHEMA, AD_TABLE.defaults
            )
            ad_days = with_derived_columns(exported_df, roster or self.roster())

        def initialize_table(table: Table, df: DataFrame | None) -> None:
            table.create()
            if df is not None:
                table.insert_missing(df)

        run_concurrently(
            self.spark,
            lambda: initialize_table(self.ad_table, ad_days),
            lambda: initialize_table(self.account_table, account_days),
            lambda: initialize_table(self.summary_table, summary),
            lambda: self.adopt_roster(roster),
        )

    def roster(self) -> Roster | None:
        """Return the store's creator roster, or None if it has none."""
        return (
            Roster(self.roster_table.read())
            if self.roster_table.version().number
            else None
        )

    def keep_roster(self, roster: Roster) -> None:
        """Save the roster for future loads. :func:`adtally.store.upkeep.replace_roster` also retags existing rows."""
        current_df = self.roster_table.read()
        new_df = roster.entries
        if not self.roster_table.version().number or current_df.exceptAll(new_df).union(
            new_df.exceptAll(current_df)
        ).take(1):
            self.roster_table.rewrite(lambda _: new_df)

    def adopt_roster(self, roster: Roster | None) -> None:
        """Save the roster if the store has none yet, so that a later load without one does not clear creator tags."""
        if roster and not self.roster_table.version().number:
            self.keep_roster(roster)

    def refresh_summary(
        self, run_time: datetime | None = None, months: Iterable[str] | None = None
    ) -> DataFrame:
        """Recompute the metrics for the given months (default all), upsert them, and return the rows written.

        Summary rows for months without ad rows are left unchanged.
        """
        months = None if months is None else list(months)
        return self.summarize(self.ad_days(months), self.account_days(months), run_time)

    def summarize(
        self,
        ad_days: DataFrame,
        account_days: DataFrame,
        run_time: datetime | None = None,
    ) -> DataFrame:
        """Aggregate facts from any source and upsert the result into the summary. The facts must cover whole months."""
        return self.summary_table.upsert(
            monthly_summary(ad_days, account_days), run_time, checked=True
        )

    def ad_days(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the ad facts for the given months (default all)."""
        return self.ad_table.read(months).drop(*POSITION_COLUMNS)

    def account_days(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the account facts for the given months (default all)."""
        return self.account_table.read(months).drop(*POSITION_COLUMNS)

    def summary(self) -> DataFrame:
        """Read the monthly summary as of its last refresh."""
        return self.summary_table.read()

    def current_summary(self, as_of: date | None = None) -> DataFrame:
        """Return the summary row for the month of ``as_of`` (default today), if there is one."""
        return self.summary().where(f"month_year = '{date_or_today(as_of):%Y-%m}'")

    def control_totals(self) -> DataFrame:
        """Return fact row counts and sums alongside the summary metrics, for each month present in any table."""
        ad_totals_df = (
            self.ad_days()
            .groupBy("month_year")
            .agg(F.expr("count(*) AS ad_rows"), F.expr("sum(spend) AS ad_spend"))
        )
        account_totals_df = (
            self.account_days()
            .groupBy("month_year")
            .agg(
                F.expr("count(*) AS account_rows"),
                F.expr("sum(reach) AS account_reach"),
            )
        )
        joined_df = ad_totals_df.join(account_totals_df, "month_year", "full").join(
            self.summary(), "month_year", "full"
        )
        return joined_df.selectExpr(
            "month_year",
            "nvl(ad_rows, 0) AS ad_rows",
            f"cast(nvl(ad_spend, 0) AS {MONEY_TYPE}) AS ad_spend",
            "nvl(account_rows, 0) AS account_rows",
            "nvl(account_reach, 0) AS account_reach",
            "total_spend AS summary_spend",
            "avg_reach AS summary_reach",
            "champion_ads_count",
        )
