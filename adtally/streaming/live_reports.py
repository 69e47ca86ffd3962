"""Reports updated incrementally from the raw feeds, handling out-of-order and arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.analysis.integrity import reconciliation_status_sql
from adtally.functions.dates import collect_distinct_dates, utc_date, utc_hour
from adtally.functions.ratios import named_ratios
from adtally.functions.sums import sum_columns
from adtally.operators.conform import conform_to_schema
from adtally.operators.reports import ACCOUNT_REPORT, AD_REPORT
from adtally.schemas import (
    AD_KEY,
    ARRIVAL_SCHEMA,
    MEASURES_SCHEMA,
    PERIOD_SCHEMA,
    Schema,
)
from adtally.sinks.table import TableSpec
from adtally.streaming.job import LiveReport
from adtally.workspace import cached

MONTH_SCHEMA: Schema = {"month_year": "string"}
SNAPSHOT_SCHEMA: Schema = {
    "ad_id": "string",
    **PERIOD_SCHEMA,
    **MONTH_SCHEMA,
    **ARRIVAL_SCHEMA,
}
AMOUNTS_SCHEMA: Schema = {
    name: MEASURES_SCHEMA[name]
    for name in ("impressions", "spend", "purchases", "purchase_value")
}
IMPRESSIONS_SCHEMA: Schema = {
    "ad_impressions": "bigint",
    "account_impressions": "bigint",
}


class CampaignSpend(LiveReport):
    """Daily spend and ROAS per campaign, computed from the latest snapshot of each ad-day.

    If a revision moves an ad to another campaign, its amounts are reattributed to that campaign.
    """

    STATE = TableSpec(
        "snapshots",
        {**SNAPSHOT_SCHEMA, "campaign_id": "string", **AMOUNTS_SCHEMA},
        AD_KEY,
        "date_start",
    )
    RESULT = TableSpec(
        "campaign_days",
        {
            "campaign_id": "string",
            "date_start": "date",
            "ad_days": "bigint",
            **AMOUNTS_SCHEMA,
            "roas": "double",
            **MONTH_SCHEMA,
        },
        key=("campaign_id", "date_start"),
        dated_by="date_start",
    )

    def prepare(self, ad_feed: DataFrame) -> DataFrame:
        return AD_REPORT.valid_rows(ad_feed).select(
            *AD_KEY, *ARRIVAL_SCHEMA, "campaign_id", *AMOUNTS_SCHEMA
        )

    def summarize(self, state_df: DataFrame) -> DataFrame:
        totals_df = state_df.groupBy(*self.RESULT.key).agg(
            *sum_columns("ad_days", *AMOUNTS_SCHEMA)
        )
        return totals_df.select("*", *named_ratios("roas"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the batch's deltas to the result. State is committed last, so a retry computes the same deltas."""
        dates = collect_distinct_dates(batch_df, "date_start")
        result_key = self.RESULT.key
        if not dates:
            return
        with cached(
            self._state.read_days(dates, batch_df.select(*AD_KEY))
        ) as existing_df:
            latest_df = self.fold(
                existing_df.union(conform_to_schema(batch_df, self.STATE.schema))
            )
            retractions_df = existing_df.selectExpr(
                *result_key,
                "-1L AS ad_days",
                *(f"-{name} AS {name}" for name in AMOUNTS_SCHEMA),
            )
            deltas_df = retractions_df.union(
                latest_df.selectExpr(*result_key, "1L", *AMOUNTS_SCHEMA)
            )
            previous_totals_df = self._result.read_days(
                dates,
                existing_df.select(*result_key).union(batch_df.select(*result_key)),
            )
            self._result.append(
                self.summarize(
                    deltas_df.union(previous_totals_df.select(*deltas_df.columns))
                ),
                batch_id,
                checked=True,
            )
            self._state.append(latest_df, batch_id, checked=True)

    def result(self) -> DataFrame:
        return super().result().where("ad_days > 0")


class FeedReconciliation(LiveReport):
    """Reconciles account-level impressions against summed ad-level impressions for each run and date.

    Both reports share one state table, where account rows are snapshots with a null ``ad_id``. Either
    feed can therefore arrive first, with any delay between them.
    """

    STATE = TableSpec(
        "snapshots",
        {**SNAPSHOT_SCHEMA, **IMPRESSIONS_SCHEMA},
        ("run_id", *AD_KEY),
        "date_start",
    )
    RESULT = TableSpec(
        "run_days",
        {
            "run_id": "bigint",
            "date_start": "date",
            **IMPRESSIONS_SCHEMA,
            "status": "string",
            **MONTH_SCHEMA,
        },
        key=("run_id", "date_start"),
        dated_by="date_start",
    )

    def prepare(self, ad_feed: DataFrame, account_feed: DataFrame) -> DataFrame:
        ads_df = AD_REPORT.valid_rows(ad_feed).selectExpr(
            *AD_KEY, *ARRIVAL_SCHEMA, "impressions AS ad_impressions"
        )
        accounts_df = ACCOUNT_REPORT.valid_rows(account_feed).selectExpr(
            "date_start", *ARRIVAL_SCHEMA, "impressions AS account_impressions"
        )
        return ads_df.unionByName(accounts_df, allowMissingColumns=True)

    def summarize(self, state_df: DataFrame) -> DataFrame:
        totals_df = state_df.groupBy(*self.RESULT.key).agg(
            *sum_columns(*IMPRESSIONS_SCHEMA)
        )
        return totals_df.withColumn(
            "status", F.expr(reconciliation_status_sql(*IMPRESSIONS_SCHEMA))
        )


class FetchVolume(LiveReport):
    """Exact counts of delivered, distinct and invalid ad feed rows per UTC fetch hour.

    The state tracks seen positions in bitmaps, with one row per block of 64 positions in a page.
    This keeps it much smaller than the feed, and redelivered rows leave the bitmaps unchanged.
    """

    HOUR: Schema = {"hour_start": "timestamp", "fetch_date": "date"}
    BLOCK: Schema = {
        **HOUR,
        "request_account_id": "string",
        "run_id": "bigint",
        "page": "int",
        "block": "int",
    }
    COUNTS = ("delivered_rows", "distinct_rows", "invalid_rows", "runs", "accounts")

    STATE = TableSpec(
        "positions",
        {
            **BLOCK,
            "delivered_rows": "bigint",
            "seen": "bigint",
            "invalid": "bigint",
            "oldest_date": "date",
            **MONTH_SCHEMA,
        },
        key=tuple(BLOCK),
        dated_by="fetch_date",
    )
    RESULT = TableSpec(
        "hours",
        {
            **HOUR,
            **dict.fromkeys(COUNTS, "bigint"),
            "oldest_date": "date",
            **MONTH_SCHEMA,
        },
        key=("hour_start",),
        dated_by="fetch_date",
    )

    def prepare(self, ad_feed: DataFrame) -> DataFrame:
        keyed_df = AD_REPORT.screen(ad_feed).withColumns(
            {
                "hour_start": utc_hour("fetched_at"),
                "fetch_date": utc_date("fetched_at"),
                "block": F.expr("pos >> 6"),
            }
        )
        bitmask_expr = "shiftleft(1L, pos & 63)"
        return keyed_df.selectExpr(
            *self.BLOCK,
            "1L AS delivered_rows",
            f"{bitmask_expr} AS seen",
            f"if(is_valid, 0L, {bitmask_expr}) AS invalid",
            "if(is_valid, date_start, NULL) AS oldest_date",
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.BLOCK).agg(
            *sum_columns("delivered_rows"),
            F.expr("bit_or(seen) AS seen"),
            F.expr("bit_or(invalid) AS invalid"),
            F.expr("min(oldest_date) AS oldest_date"),
        )

    def summarize(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy(*self.HOUR).agg(
            *sum_columns("delivered_rows"),
            F.expr("sum(bit_count(seen)) AS distinct_rows"),
            F.expr("sum(bit_count(invalid)) AS invalid_rows"),
            F.expr("count(DISTINCT run_id) AS runs"),
            F.expr("count(DISTINCT request_account_id) AS accounts"),
            F.expr("min(oldest_date) AS oldest_date"),
        )

    def result(self) -> DataFrame:
        return super().result().drop("fetch_date")
