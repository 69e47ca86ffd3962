"""Alert as soon as an ad gains or loses champion status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.champion import DEFAULT_CHAMPION_RULE, ChampionRule
from adtally.functions.dates import collect_distinct_dates
from adtally.operators.arrivals import get_latest_records
from adtally.operators.conform import conform_to_schema
from adtally.operators.reports import AD_REPORT
from adtally.operators.rollups import aggregate_ad_id_months
from adtally.schemas import AD_KEY, ARRIVAL_SCHEMA, MONEY_TYPE, Schema
from adtally.sinks.log import BatchLog
from adtally.sinks.table import Table, TableSpec
from adtally.streaming.job import StreamJob
from adtally.streaming.live_reports import SNAPSHOT_SCHEMA
from adtally.workspace import cached, run_concurrently

AD_MONTH_SCHEMA: Schema = {"month_year": "string", "ad_id": "string"}
AMOUNTS_SCHEMA: Schema = {"spend": MONEY_TYPE, "purchase_value": MONEY_TYPE}

SNAPSHOTS_TABLE = TableSpec(
    "snapshots", {**SNAPSHOT_SCHEMA, **AMOUNTS_SCHEMA}, AD_KEY, "date_start"
)
CHAMPIONS_TABLE = TableSpec(
    "champions",
    {
        **AD_MONTH_SCHEMA,
        **AMOUNTS_SCHEMA,
        "roas": "double",
        "champion": "boolean",
        "month_start": "date",
    },
    key=tuple(AD_MONTH_SCHEMA),
    dated_by="month_start",
)
ALERT_SCHEMA: Schema = {
    "batch_number": "bigint",
    **AD_MONTH_SCHEMA,
    "change": "string",
    "alerted_at": "timestamp",
}


class ChampionMonitor(StreamJob):
    """Consumes the ad feed and logs which ads ``gained`` or ``lost`` monthly champion status in each batch.

    A new job seeds its state from the stored facts ``ad_days`` without alerting on existing champions; a resumed
    job ignores ``ad_days``. Status is evaluated by ``ad_id`` alone, and only for ads present in the batch. Alerts
    are written idempotently before the champions table is updated, so a restart neither loses nor duplicates
    them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ad_days: DataFrame,
        grain: str = "day",
        rule: ChampionRule = DEFAULT_CHAMPION_RULE,
    ):
        super().__init__(spark, folder)
        self.rule = rule
        self.alerts = BatchLog(spark, f"{self.folder}/alerts", ALERT_SCHEMA)
        self._snapshots = Table(spark, self.folder, SNAPSHOTS_TABLE, grain)
        self._champions = Table(spark, self.folder, CHAMPIONS_TABLE)
        run_concurrently(
            spark,
            lambda: _seed_table(self._snapshots, ad_days),
            lambda: _seed_table(
                self._champions, self._judged(ad_days).where("champion")
            ),
        )

    def champions(self) -> DataFrame:
        """Return the champions for all months as of the last completed batch."""
        return self._champions.read().where("champion").drop("champion", "month_start")

    def prepare(self, ad_feed: DataFrame) -> DataFrame:
        return AD_REPORT.valid_rows(ad_feed).select(
            *AD_KEY, *ARRIVAL_SCHEMA, *AMOUNTS_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_distinct_dates(batch_df, "date_start")
        if not dates:
            return
        existing_df = self._snapshots.read_days(dates, batch_df.select(*AD_KEY))
        self._snapshots.append(
            get_latest_records(
                existing_df.union(conform_to_schema(batch_df, SNAPSHOTS_TABLE.schema)),
                AD_KEY,
            ),
            batch_id,
            checked=True,
        )

        months = {date[:7] for date in dates}
        ad_ids_df = batch_df.select("ad_id")
        previous_df = (
            self._champions.read(months, ad_ids_df)
            .where("champion")
            .selectExpr(*AD_MONTH_SCHEMA, "true AS was_champion")
        )
        current_df = self._judged(self._snapshots.read(months, ad_ids_df)).join(
            previous_df, list(AD_MONTH_SCHEMA), "left"
        )
        with cached(current_df.where("champion OR was_champion")) as updates_df:
            changed_df = updates_df.where("champion != nvl(was_champion, false)")
            alerts_df = changed_df.selectExpr(
                *AD_MONTH_SCHEMA,
                "if(champion, 'gained', 'lost') AS change",
                "now() AS alerted_at",
            )
            self.alerts.append(
                alerts_df.withColumn("batch_number", F.lit(batch_id)), batch_id
            )
            self._champions.append(updates_df, batch_id, checked=True)

    def _judged(self, ad_days: DataFrame) -> DataFrame:
        return aggregate_ad_id_months(ad_days, self.rule).withColumn(
            "month_start", F.expr("date(concat(month_year, '-01'))")
        )


def _seed_table(table: Table, df: DataFrame) -> None:
    if table.version().number == 0:
        table.rewrite(lambda _: df, checked=True)
