"""Incrementally update all store tables from the ad and account report streams."""

from pyspark.sql import DataFrame

from adtally.operators.creators import Roster
from adtally.operators.reports import ACCOUNT_REPORT, AD_REPORT
from adtally.operators.rollups import (
    aggregate_monthly_totals,
    apply_totals_delta,
    compute_summary_metrics,
)
from adtally.store.load import Load
from adtally.store.store import Store
from adtally.streaming.job import StreamJob
from adtally.workspace import run_concurrently


class StoreUpdater(StreamJob):
    """Merges each batch of the ad and account feeds, including arbitrarily late data, and updates the summary.

    Both feeds share one query so that the summary has a single writer. The job keeps monthly totals in memory
    and applies deltas for the ads affected by each batch. It fully recomputes the totals only on its first
    batch, or after another writer has modified the ad table.
    """

    def __init__(self, store: Store, roster: Roster | None = None):
        super().__init__(store.spark, f"{store.root}/stream")
        self.store = store
        self.roster = roster
        self._totals: DataFrame | None = None
        self._totals_version: int | None = None

    def prepare(self, ad_feed: DataFrame, account_feed: DataFrame) -> DataFrame:
        ads_df = AD_REPORT.screen(ad_feed).selectExpr("struct(*) AS ad")
        accounts_df = ACCOUNT_REPORT.screen(account_feed).selectExpr(
            "struct(*) AS account"
        )
        return ads_df.unionByName(accounts_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        load = Load(self.store, self.roster)
        ad_table = self.store.ad_table
        previous_version = ad_table.version()
        ad_result, account_result = run_concurrently(
            self.spark,
            lambda: load.merge(
                AD_REPORT, batch_df.where("ad IS NOT NULL").select("ad.*")
            ),
            lambda: load.merge(
                ACCOUNT_REPORT,
                batch_df.where("account IS NOT NULL").select("account.*"),
            ),
        )
        totals_df = self._totals
        months = (ad_result + account_result).months
        if previous_version.number != self._totals_version:
            totals_df = aggregate_monthly_totals(ad_table.read())
            months = ad_table.months()
        elif ad_result.valid_rows:
            ad_ids_df = ad_result.written[ad_table.spec.name].select("ad_id")
            old_df, new_df = (
                aggregate_monthly_totals(
                    ad_table.read(ad_result.months, ad_ids_df, version)
                )
                for version in (previous_version, None)
            )
            totals_df = apply_totals_delta(totals_df, old_df, new_df)
        # Safe to collect to the driver: the row count is bounded by the number of months.
        self._totals, self._totals_version = (
            self.spark.createDataFrame(totals_df.toArrow()),
            ad_table.version().number,
        )
        if months:
            affected_totals_df = self._totals.where(
                self._totals["month_year"].isin(months)
            )
            summary_df = compute_summary_metrics(
                affected_totals_df, self.store.account_days(months)
            )
            self.store.summary_table.upsert(summary_df, load.run_time, checked=True)
