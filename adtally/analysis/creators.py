"""Performance reports and attribution audits for the creators tagged in ad set names.

The facts are aggregated by ad set name before matching, so a name that appears in many rows is matched
once per ad rather than once per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.champion import DEFAULT_CHAMPION_RULE, ChampionRule
from adtally.functions.ratios import named_ratios, ratio
from adtally.functions.sums import sum_columns, sum_columns_or_zero
from adtally.operators.creators import Roster
from adtally.operators.pinning import add_pushdown_barrier
from adtally.schemas import THRUPLAYS_COLUMN, VIDEO_VIEWS_COLUMN

# Emits one row per tagged creator, or a single row with a null creator if there is none.
EXPLODE_CREATORS_SQL = "explode(if(creator_2 IS NULL, array(creator_1), array(creator_1, creator_2))) AS creator"

# Builds a regex that matches ``entry.alias`` literally, with no letter directly before or after it.
WHOLE_WORD_PATTERN_SQL = (
    r"concat(r'(^|\P{L})\Q', replace(entry.alias, r'\E', r'\E\\E\Q'), r'\E(\P{L}|\z)')"
)


def build_monthly_leaderboard(ad_days: DataFrame, roster: Roster) -> DataFrame:
    """Compute each creator's monthly metrics and rank by revenue.

    A row with two creators is attributed in full to both. Untagged rows are grouped under an unranked null creator.
    """
    measures = (
        "impressions",
        "spend",
        "purchases",
        "purchase_value",
        VIDEO_VIEWS_COLUMN,
        THRUPLAYS_COLUMN,
    )
    ad_totals = ad_days.groupBy("month_year", "ad_id", "adset_name").agg(
        *sum_columns(*measures)
    )
    creator_totals = (
        roster.tag(ad_totals)
        .selectExpr("*", EXPLODE_CREATORS_SQL)
        .groupBy("month_year", "creator")
        .agg(F.expr("count(DISTINCT ad_id) AS ads"), *sum_columns_or_zero(*measures))
    )
    has_creator = F.expr("creator IS NOT NULL")
    rank_window = Window.partitionBy("month_year", has_creator).orderBy(
        F.desc("purchase_value")
    )
    return creator_totals.select(
        "month_year",
        "creator",
        F.when(has_creator, F.rank().over(rank_window)).alias("place"),
        "ads",
        *measures[:4],
        *named_ratios("roas", "cpa", "view_rate", "thruplay_rate"),
    )


def compute_champion_rates(
    ad_days: DataFrame, roster: Roster, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> DataFrame:
    """Compute how often each creator's ads become champions. Ad-months are attributed by their latest ad set name."""
    ad_months = (
        ad_days.groupBy("month_year", "ad_id", "adset_name")
        # Pack both dates into a bigint so this large aggregation stays hash-based; a struct would prevent that.
        .agg(
            F.expr(
                "max(shiftleft(bigint(unix_date(date_start)), 32) + unix_date(date_stop)) AS last_period"
            ),
            *sum_columns("spend", "purchase_value"),
        )
        .groupBy("month_year", "ad_id")
        .agg(
            F.expr("max_by(adset_name, last_period) AS adset_name"),
            *sum_columns("spend", "purchase_value"),
        )
    )
    creator_counts = (
        roster.tag(ad_months)
        .selectExpr("*", EXPLODE_CREATORS_SQL)
        .groupBy("creator", "ad_id")
        .agg(
            F.expr("count(*) AS ad_months"),
            F.count_if(rule.passes()).alias("champion_months"),
        )
        .groupBy("creator")
        .agg(
            F.expr("count(*) AS ads"),
            *sum_columns("ad_months", "champion_months"),
            F.expr("count_if(champion_months > 0) AS champion_ad_ids"),
        )
    )
    all_creators = roster.creators().join(creator_counts, "creator", "left").fillna(0)
    return all_creators.withColumn("hit_rate", ratio("champion_ad_ids", "ads"))


def compute_pair_performance(ad_days: DataFrame, roster: Roster) -> DataFrame:
    """Compute the all-time ROAS of each creator pair, along with each member's solo ROAS."""
    ad_totals = ad_days.groupBy("ad_id", "adset_name").agg(
        *sum_columns("spend", "purchase_value")
    )
    # A solo creator is represented as a pair with creator_a = creator_b.
    pair_totals = (
        roster.tag(ad_totals)
        .groupBy(
            F.expr("least(creator_1, creator_2) AS creator_a"),
            F.expr("greatest(creator_1, creator_2) AS creator_b"),
        )
        .agg(
            F.expr("count(DISTINCT ad_id) AS ads"),
            *sum_columns_or_zero("spend", "purchase_value"),
        )
        .select("*", *named_ratios("roas"))
    )
    # A member has at most one pair per creator in the roster, which bounds the window partition size.
    solo_roas = F.expr("max(if(creator_a = creator_b, roas, NULL))").over(
        Window.partitionBy("member")
    )
    return (
        pair_totals.selectExpr("*", "explode(array(creator_a, creator_b)) AS member")
        .withColumn("solo_roas", solo_roas)
        .where("creator_a != creator_b")
        .groupBy(*pair_totals.columns)
        .agg(
            F.expr("min_by(solo_roas, member) AS solo_roas_a"),
            F.expr("max_by(solo_roas, member) AS solo_roas_b"),
        )
    )


def audit_creator_tags(ad_days: DataFrame, roster: Roster) -> DataFrame:
    """Find ad set names that match no creator, match one only inside a longer word, or match more than two."""
    adset_totals = ad_days.groupBy("adset_name").agg(
        F.expr("count(DISTINCT ad_id) AS ads"), *sum_columns_or_zero("spend")
    )
    whole_word_matches_sql = f"filter(matches, entry -> regexp_like(upper(adset_name), {WHOLE_WORD_PATTERN_SQL}))"
    match_counts = roster.match(adset_totals).selectExpr(
        "adset_name",
        "size(array_distinct(matches.creator)) AS creators_found",
        f"size(array_except(matches.creator, {whole_word_matches_sql}.creator)) AS inside_word",
        "ads",
        "spend",
    )
    issue_sql = """CASE WHEN creators_found = 0 THEN 'untagged'
                    WHEN inside_word > 0 THEN 'inside_word'
                    WHEN creators_found > 2 THEN 'too_many' END AS issue"""
    classified = match_counts.selectExpr(
        "adset_name", issue_sql, "creators_found", "inside_word", "ads", "spend"
    )
    return add_pushdown_barrier(classified, "issue").where("issue IS NOT NULL")
