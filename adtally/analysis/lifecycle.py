"""Ad lifecycle analysis: name history, creative families, and performance by age and cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.champion import DEFAULT_CHAMPION_RULE, ChampionRule
from adtally.functions.dates import month_key, month_index
from adtally.functions.ratios import named_ratios, ratio
from adtally.functions.sums import sum_columns, sum_columns_or_zero
from adtally.operators.changes import with_changes
from adtally.operators.components import connected_components
from adtally.operators.lookup import join_lookup
from adtally.schemas import AD_KEY, IDENTITY_COLUMNS, PERIOD_SCHEMA, VIDEO_VIEWS_COLUMN
from adtally.workspace import checkpoint_dataframe

PLACEMENT_COLUMNS = tuple(name for name in IDENTITY_COLUMNS if name != "ad_id")


def build_name_history(ad_days: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ad's names and placement, with validity dates.

    Reverting to an earlier name starts a new version; gaps in the dates do not.
    """
    states = ad_days.select(*AD_KEY, "id", F.struct(*PLACEMENT_COLUMNS).alias("state"))
    changes = with_changes(states, ["ad_id"], [*PERIOD_SCHEMA, "id"], month_key())
    # Emit each changed row twice: once to open the new version and once to close the previous one.
    version_events = changes.selectExpr(
        "*",
        "explode(if(state != previous, array(false, true), array(false))) AS closes",
    )
    versions = version_events.groupBy(
        "ad_id",
        F.expr("int(if(closes, changes, changes + 1)) AS version_no"),
        F.expr("if(closes, previous, state) AS placement"),
    ).agg(
        F.expr("min(date_start) AS valid_from"),
        F.expr("min(if(closes, date_start, NULL)) AS valid_to"),
        F.expr("count_if(NOT closes) AS row_count"),
    )
    return versions.select(
        "ad_id", "version_no", "placement.*", "valid_from", "valid_to", "row_count"
    )


def compute_fatigue_by_age(ad_days: DataFrame) -> DataFrame:
    """Aggregate performance by ad age, in whole weeks since the ad's earliest known creation date.

    ``age_week`` is null if the creation date is missing or later than the report date.
    """
    measures = ("impressions", "spend", "clicks", "purchase_value", VIDEO_VIEWS_COLUMN)
    daily_totals = ad_days.groupBy("ad_id", "date_start").agg(
        F.expr("min(ad_created_time) AS created"),
        F.expr("count(*) AS ad_days"),
        *sum_columns(*measures),
    )
    age_days = F.datediff(
        "date_start", F.min("created").over(Window.partitionBy("ad_id"))
    )
    weekly_totals = (
        daily_totals.withColumn("age", age_days)
        .groupBy("ad_id", F.expr("if(age >= 0, int(age div 7), NULL) AS age_week"))
        .agg(*sum_columns("ad_days", *measures))
        .groupBy("age_week")
        .agg(F.expr("count(*) AS ads"), *sum_columns_or_zero("ad_days", *measures))
    )
    return weekly_totals.select(
        "age_week",
        "ads",
        "ad_days",
        "impressions",
        "spend",
        *named_ratios("roas", "cvr", "view_rate"),
    )


def compute_cohort_metrics(
    ad_days: DataFrame, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> DataFrame:
    """Compute monthly active ads, champions, spend and revenue for each creation-month cohort."""
    ad_window = Window.partitionBy("ad_id")
    ad_months = (
        ad_days.groupBy("ad_id", "month_year")
        .agg(
            F.expr("min(ad_created_time) AS created"),
            *sum_columns("spend", "purchase_value"),
        )
        .withColumns(
            {
                "created": F.min("created").over(ad_window),
                "debut": F.min("month_year").over(ad_window),
            }
        )
        .where("created IS NOT NULL")
        .withColumn("launch_month", month_key("created"))
    )
    month_offset = (month_index() - month_index("launch_month")).alias("month_offset")
    cohort_months = ad_months.groupBy("launch_month", month_offset).agg(
        F.expr("count_if(month_year = debut) AS debuts"),
        F.expr("count_if(spend > 0) AS active_ads"),
        F.count_if(rule.passes()).alias("champions"),
        *sum_columns_or_zero("spend", "purchase_value"),
    )
    return cohort_months.withColumn(
        "cohort_ads", F.sum("debuts").over(Window.partitionBy("launch_month"))
    ).select(
        "launch_month",
        "month_offset",
        "cohort_ads",
        "active_ads",
        ratio("active_ads", "cohort_ads").alias("active_share"),
        "champions",
        "spend",
        "purchase_value",
        *named_ratios("roas"),
    )


def group_creative_families(ad_days: DataFrame) -> DataFrame:
    """Assign each ad to a creative family: a connected component of an account's ads that ever shared a name.

    Names are trimmed and uppercased before comparison. To avoid a pairwise self-join, each ad is linked
    to the minimum ``ad_id`` for its name (the ``hub`` column). Only renamed ads can connect two hubs, so
    the connected components search runs on a graph far smaller than the full set of ads.
    """
    join_keys = ["account_id", "name"]
    ad_names = checkpoint_dataframe(
        ad_days.groupBy("ad_id", "account_id", "ad_name")
        .agg(*sum_columns("spend", "purchase_value"))
        .withColumn("name", F.expr("upper(trim(ad_name))"))
        .drop("ad_name")
    )
    hubs = (
        ad_names.where("account_id IS NOT NULL AND name != ''")
        .groupBy(*join_keys)
        .agg(F.expr("min(ad_id) AS hub"))
    )
    ad_hubs = join_lookup(ad_names, hubs, *join_keys)
    ad_nodes = checkpoint_dataframe(
        ad_hubs.groupBy("ad_id").agg(
            F.expr("nvl(min(hub), ad_id) AS node"),
            *sum_columns("spend", "purchase_value"),
        )
    )
    components = connected_components(
        ad_hubs.join(ad_nodes, "ad_id").where("hub != node").select("hub", "node")
    )

    members = join_lookup(ad_nodes, components, "node").withColumn(
        "family_id", F.expr("nvl(root, node)")
    )
    family_totals = members.groupBy("family_id").agg(
        F.expr("count(*) AS family_ads"),
        *sum_columns_or_zero("spend", "purchase_value"),
    )
    return join_lookup(
        members.select("ad_id", "family_id"), family_totals, "family_id"
    ).select(
        "ad_id",
        "family_id",
        "family_ads",
        F.expr("spend AS family_spend"),
        ratio("purchase_value", "spend").alias("family_roas"),
    )
