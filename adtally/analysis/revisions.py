"""Analysis of the platform's restatements of daily metrics, which upserts overwrite in the store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.champion import DEFAULT_CHAMPION_RULE, ChampionRule
from adtally.functions.dates import fetch_lag_days, utc_date, utc_hour, with_month
from adtally.functions.sums import to_money, sum_columns
from adtally.operators.arrivals import KEY_HASH, get_latest_records, with_key_hash
from adtally.operators.changes import with_changes
from adtally.operators.reports import AD_REPORT
from adtally.schemas import AD_KEY, ARRIVAL_SCHEMA, MEASURES_SCHEMA, MONEY_TYPE

# Maps each measure tracked for revisions to its delta column.
DELTA_COLUMNS = {
    "impressions": "impressions_delta",
    "spend": "spend_delta",
    "purchases": "purchases_delta",
    "purchase_value": "value_delta",
}
OUTCOME_COLUMNS = ("spend", "purchases", "purchase_value")


def find_restatements(raw_ads: DataFrame) -> DataFrame:
    """Return records whose measures differ from the ad-day's previous record, with revision numbers and deltas."""
    partition_cols = [KEY_HASH, *AD_KEY]
    records = with_key_hash(AD_REPORT.valid_rows(raw_ads), AD_KEY).select(
        *partition_cols, *ARRIVAL_SCHEMA, F.struct(*DELTA_COLUMNS).alias("state")
    )
    changes = with_changes(
        records, partition_cols, list(ARRIVAL_SCHEMA), utc_hour("fetched_at")
    )
    return changes.where("state != previous").select(
        *AD_KEY,
        F.expr("int(changes) AS revision"),
        "run_id",
        "fetched_at",
        fetch_lag_days().alias("lag_days"),
        *(
            F.expr(
                f"cast(state.{name} - previous.{name} AS {MEASURES_SCHEMA[name]}) AS {delta_col}"
            )
            for name, delta_col in DELTA_COLUMNS.items()
        ),
    )


def compute_lookback_losses(ad_rows: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Compute the late-arriving revisions that a load would miss for each lookback, given in days.

    Each lookback includes only the ad-days that were fetched both within and after it.
    """
    lookbacks_sql = (
        f"array({', '.join(f'{days:d}' for days in sorted(set(lookbacks)))})"
    )
    lag_window = Window.partitionBy(*AD_KEY).orderBy("lag")
    unbounded_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Keep one snapshot per ad-day and fetch date. It applies to every lookback in [lag, next_lag).
    snapshots = get_latest_records(
        ad_rows.withColumn("lag", fetch_lag_days()), [*AD_KEY, "lag"]
    ).select(
        "lag",
        F.struct(*OUTCOME_COLUMNS).alias("early"),
        F.lead("lag").over(lag_window).alias("next_lag"),
        F.last(F.struct(*OUTCOME_COLUMNS)).over(unbounded_window).alias("final"),
    )
    cutoff_snapshots = snapshots.selectExpr(
        "*", f"explode({lookbacks_sql}) AS days_back"
    ).where("lag <= days_back AND days_back < next_lag")
    all_lookbacks = ad_rows.sparkSession.sql(
        f"SELECT explode({lookbacks_sql}) AS days_back"
    )
    return (
        cutoff_snapshots.unionByName(all_lookbacks, allowMissingColumns=True)
        .groupBy("days_back")
        .agg(
            F.expr("count(early) AS ad_days"),
            F.expr("count_if(early != final) AS revised_days"),
            to_money("nvl(sum(final.spend - early.spend), 0)").alias("spend_missed"),
            F.expr(
                "nvl(sum(final.purchases - early.purchases), 0) AS purchases_missed"
            ),
            to_money("nvl(sum(final.purchase_value - early.purchase_value), 0)").alias(
                "value_missed"
            ),
            to_money("nvl(sum(final.purchase_value), 0)").alias("final_value"),
        )
    )


def compute_totals_by_fetch_day(
    ad_rows: DataFrame, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> DataFrame:
    """Compute each month's point-in-time totals and champion count at the end of each of its fetch dates.

    Avoids rebuilding historical snapshots by computing deltas per fetch date: first for each ad-day,
    then for each ad's champion status, and finally for the month. Running sums accumulate the deltas.
    Each window partition has at most one row per report date and fetch date for a single ad or month.
    """
    ad_month_keys = ["month_year", "ad_id"]
    snapshots = get_latest_records(
        ad_rows.withColumn("known_on", utc_date("fetched_at")), [*AD_KEY, "known_on"]
    )
    # Repartition once so that both windows and the aggregation between them share a single shuffle.
    snapshots = with_month(snapshots).repartition(*ad_month_keys)

    ad_day_window = Window.partitionBy("month_year", *AD_KEY).orderBy("known_on")
    ad_day_deltas = snapshots.withColumns(
        {
            "ad_days": F.lag("known_on").over(ad_day_window).isNull().cast("bigint"),
            **{
                name: F.col(name) - F.lag(name, default=0).over(ad_day_window)
                for name in OUTCOME_COLUMNS
            },
        }
    )

    ad_window = Window.partitionBy(*ad_month_keys).orderBy("known_on")
    ad_deltas = (
        ad_day_deltas.groupBy(*ad_month_keys, "known_on")
        .agg(F.struct(*sum_columns("ad_days", *OUTCOME_COLUMNS)).alias("change"))
        .withColumns(
            {
                name: F.sum(f"change.{name}").over(ad_window).cast(MONEY_TYPE)
                for name in ("spend", "purchase_value")
            }
        )
        .withColumn("champion", rule.passes().cast("int"))
        .select(
            "month_year",
            "known_on",
            "change.*",
            (F.col("champion") - F.lag("champion", default=0).over(ad_window)).alias(
                "champion_ads_count"
            ),
        )
    )

    measures = ("ad_days", *OUTCOME_COLUMNS, "champion_ads_count")
    month_window = Window.partitionBy("month_year").orderBy("known_on")
    month_deltas = ad_deltas.groupBy("month_year", "known_on").agg(
        *sum_columns(*measures)
    )
    return month_deltas.withColumns(
        {
            name: F.sum(name)
            .over(month_window)
            .cast(MEASURES_SCHEMA.get(name, "bigint"))
            for name in measures
        }
    )
