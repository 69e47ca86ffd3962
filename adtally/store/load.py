"""The load pipeline: validate both reports, upsert both fact tables and refresh the summary.

Each of the three writes is atomic and idempotent apart from ``updated_at``, so a load interrupted at
any point can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import DEFAULT_DAYS_BACK, DateWindow, utc_now
from adtally.functions.parsing import parse_date
from adtally.functions.sums import sum_columns
from adtally.operators.creators import Roster
from adtally.operators.pages import flatten
from adtally.operators.records import account_records, ad_records
from adtally.operators.reports import (
    ACCOUNT_REPORT,
    AD_REPORT,
    REPORTS,
    Report,
    get_valid_rows,
    rejected,
)
from adtally.sinks.quarantine import InvalidInputError, raise_if_invalid
from adtally.sources.landing import Landing
from adtally.sources.platform import FetchResult
from adtally.store.store import Store
from adtally.workspace import cached, run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A load's valid and invalid row counts, and the dates of its valid rows.

    ``written`` maps the name of each table the load wrote to the rows it inserted or updated.
    """

    valid_rows: int
    invalid_rows: int
    days: frozenset[str]
    written: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def months(self) -> list[str]:
        """The months covered by the valid rows, whether or not any data changed."""
        return sorted({day[:7] for day in self.days})

    def __add__(self, other: LoadResult) -> LoadResult:
        counts = (
            self.valid_rows + other.valid_rows,
            self.invalid_rows + other.invalid_rows,
        )
        return LoadResult(
            *counts, self.days | other.days, {**self.written, **other.written}
        )


@dataclass(frozen=True)
class Load:
    """A single load of raw report rows into a store.

    Rows whose ``date_start`` is outside ``window`` are ignored. Invalid rows are quarantined or, if
    ``strict``, fail the load before their table is written. ``roster`` defaults to the store's roster.
    """

    store: Store
    roster: Roster | None = None
    window: DateWindow | None = None
    strict: bool = False
    run_time: datetime = field(default_factory=utc_now)

    def run(
        self, raw_ads: DataFrame, raw_accounts: DataFrame, incremental: bool = False
    ) -> LoadResult:
        """Load both reports, then refresh the summary for all months, or only the affected ones if ``incremental``."""
        if self.strict:
            ad_result = self.ads(raw_ads)
            account_result = self.accounts(raw_accounts)
        else:
            ad_result, account_result = run_concurrently(
                self.store.spark,
                lambda: self.ads(raw_ads),
                lambda: self.accounts(raw_accounts),
            )
        result = ad_result + account_result
        summary_df = self.store.refresh_summary(
            self.run_time, result.months if incremental else None
        )
        return replace(
            result,
            written={**result.written, self.store.summary_table.spec.name: summary_df},
        )

    def run_fetched(
        self, fetch_result: FetchResult, incremental: bool = False
    ) -> LoadResult:
        """Call :meth:`run` on a fetch's complete reports, and quarantine the pages of incomplete ones."""
        if self.strict and (failed_runs := fetch_result.failures().take(1)):
            raise InvalidInputError(
                f"a report did not arrive whole: {failed_runs[0].asDict()}"
            )
        for report in REPORTS:
            self.store.quarantine.keep_pages(
                report, fetch_result.pages(report, complete=False)
            )
        raw_ads, raw_accounts = (
            flatten(fetch_result.pages(report), report, keep_unreadable=True)
            for report in REPORTS
        )
        return self.run(raw_ads, raw_accounts, incremental)

    def ads(self, raw_df: DataFrame) -> LoadResult:
        """Load raw rows of the ad report."""
        with cached(self.screen(AD_REPORT, raw_df)) as validated_df:
            return self.merge(AD_REPORT, validated_df)

    def accounts(self, raw_df: DataFrame) -> LoadResult:
        """Load raw rows of the account report."""
        with cached(self.screen(ACCOUNT_REPORT, raw_df)) as validated_df:
            return self.merge(ACCOUNT_REPORT, validated_df)

    def screen(self, report: Report, raw_df: DataFrame) -> DataFrame:
        """Validate and cast the rows in the date window.

        A row with an unparseable date could belong to the window, so it is marked invalid rather than dropped.
        """
        if self.window:
            raw_df = raw_df.where(
                ~self.window.holds(parse_date("date_start")).eqNullSafe(False)
            )
        # Repaired rows from the quarantine still have their previous validation errors.
        return report.screen(raw_df.drop("bad_fields"))

    def merge(self, report: Report, validated_df: DataFrame) -> LoadResult:
        """Upsert valid rows and quarantine invalid ones. Cache ``validated_df`` first, as it is read repeatedly."""
        result = _count_rows_by_date(validated_df)
        logger.info(
            "%s report: %d valid rows, %d invalid",
            report.name,
            result.valid_rows,
            result.invalid_rows,
        )
        if self.strict and result.invalid_rows:
            raise_if_invalid(report, rejected(validated_df))

        def write_valid() -> dict[str, DataFrame]:
            if not result.valid_rows:
                return {}
            if report is AD_REPORT:
                self.store.adopt_roster(self.roster)
                table = self.store.ad_table
                records = ad_records(
                    get_valid_rows(validated_df), self.roster or self.store.roster()
                )
            else:
                table = self.store.account_table
                records = account_records(get_valid_rows(validated_df))
            # Constraints already hold: required columns are set, keys are unique, and ids are preserved or new.
            return {
                table.spec.name: table.upsert(
                    records, self.run_time, result.days, checked=True
                )
            }

        def write_invalid() -> None:
            if result.invalid_rows:
                self.store.quarantine.keep_rows(report, rejected(validated_df))

        written, _ = run_concurrently(self.store.spark, write_valid, write_invalid)
        return replace(result, written=written)


def _count_rows_by_date(validated_df: DataFrame) -> LoadResult:
    """Count rows per date, grouping invalid rows under null. With one row per date, the result is safe to collect."""
    counts_df = (
        validated_df.selectExpr("if(is_valid, date_start, NULL) AS day")
        .groupBy("day")
        .count()
    )
    counts = dict(counts_df.selectExpr("string(day)", "count").collect())
    invalid_count = counts.pop(None, 0)
    return LoadResult(sum(counts.values()), invalid_count, frozenset(counts))


def load_landed(
    store: Store,
    landing: Landing,
    roster: Roster | None = None,
    *,
    days_back: int = DEFAULT_DAYS_BACK,
    as_of: date | None = None,
    account: str | None = None,
    strict: bool = False,
    incremental: bool = False,
    run_time: datetime | None = None,
) -> LoadResult:
    """Run the scheduled load, reloading ``as_of`` (default today) and the preceding ``days_back`` days.

    The platform keeps revising recent days, so every run replaces them. Use a large ``days_back`` to
    backfill. Pages need no deduplication here, since only one record per key and day is kept anyway.

    Pages are included regardless of when they were fetched or landed. Those known to be entirely outside the
    window are not parsed again, so the cost of a run does not grow with the landing zone's history.
    """
    window = DateWindow.lookback(days_back, as_of)
    raw_ads, raw_accounts = (
        flatten(landing.pages(report, account, window), report, keep_unreadable=True)
        for report in REPORTS
    )
    load = Load(store, roster, window, strict, run_time or utc_now())
    return load.run(raw_ads, raw_accounts, incremental)


def get_run_results(store: Store, fetch_result: FetchResult) -> DataFrame:
    """Return each loaded run's outcome, quarantined row count, and the row counts and spend of its current facts."""
    invalid_df = DataFrame.union(
        *(store.quarantine.rows(report).select("run_id") for report in REPORTS)
    )
    run_metrics = (
        invalid_df.groupBy("run_id").agg(F.expr("count(*) AS bad_rows")),
        store.ad_table.read()
        .groupBy("run_id")
        .agg(F.expr("count(*) AS ad_rows"), *sum_columns("spend")),
        store.account_table.read()
        .groupBy("run_id")
        .agg(F.expr("count(*) AS account_rows")),
    )
    results_df = fetch_result.outcomes()
    for metrics_df in run_metrics:
        results_df = results_df.join(metrics_df, "run_id", "left")
    metric_columns = ["bad_rows", "ad_rows", "account_rows", "spend"]
    return results_df.fillna(0, metric_columns).select(
        *fetch_result.outcomes().columns, *metric_columns
    )
