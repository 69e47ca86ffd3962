"""Queries for the creators credited in ad set names."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analysis import creators
from adtally.models.lift import estimate_creator_effects
from adtally.sources.tables import Tables


def tag_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each ad set's current and historical names with up to two creators."""
    tables = Tables(spark, data_dir)
    return tables.roster().tag(
        tables.read("stored_ad_days").select("adset_id", "adset_name").distinct()
    )


def creator_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank creators by monthly revenue, with ROAS and video engagement metrics."""
    tables = Tables(spark, data_dir)
    return creators.build_monthly_leaderboard(tables.ad_days(), tables.roster())


def creator_champion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which each creator's ads become champions."""
    tables = Tables(spark, data_dir)
    return creators.compute_champion_rates(tables.ad_days(), tables.roster())


def creator_pair_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ROAS of creator pairs with each creator's solo ROAS."""
    tables = Tables(spark, data_dir)
    return creators.compute_pair_performance(tables.ad_days(), tables.roster())


def creator_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ad set names with missing or ambiguous creator tags, with the affected spend."""
    tables = Tables(spark, data_dir)
    return creators.audit_creator_tags(tables.ad_days(), tables.roster())


def creator_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each creator's effect on ROAS, controlling for accounts and co-creators."""
    tables = Tables(spark, data_dir)
    return estimate_creator_effects(tables.ad_days(), tables.roster())
