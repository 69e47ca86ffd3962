"""Column names and types for the raw reports and typed tables.

A schema is an ordered mapping from column name to Spark SQL type. Schemas are never inferred: raw
reports arrive as strings and are cast once, in :mod:`adtally.operators.reports`.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,4)"
ACTION_LIST_TYPE = "array<struct<action_type:string,value:string>>"

IDENTITY_COLUMNS = (
    "ad_id",
    "ad_name",
    "adset_id",
    "adset_name",
    "campaign_id",
    "campaign_name",
    "account_id",
)
AD_KEY = ("ad_id", "date_start", "date_stop")
ACCOUNT_KEY = ("account_id", "date_start")

# POSITION_COLUMNS is the deduplication key for report rows. The ARRIVAL_SCHEMA columns sort rows oldest first.
POSITION_COLUMNS = ("run_id", "page", "pos")
ARRIVAL_SCHEMA: Schema = {
    "fetched_at": "timestamp",
    "run_id": "bigint",
    "page": "int",
    "pos": "int",
}

ENVELOPE_SCHEMA: Schema = {
    "run_id": "bigint",
    "request_account_id": "string",
    "fetched_at": "timestamp",
    "page": "int",
}
PAGE_SCHEMA: Schema = {**ENVELOPE_SCHEMA, "body": "string"}
PAGE_KEY = ("run_id", "page")

# Fields requested for the ad and account reports, using the platform's field names.
RAW_AD_SCHEMA: Schema = {
    **dict.fromkeys(IDENTITY_COLUMNS, "string"),
    "date_start": "string",
    "date_stop": "string",
    "impressions": "string",
    "spend": "string",
    "clicks": "string",
    "actions": ACTION_LIST_TYPE,
    "action_values": ACTION_LIST_TYPE,
    "video_thruplay_watched_actions": ACTION_LIST_TYPE,
    "video_30_sec_watched_actions": ACTION_LIST_TYPE,
    "outbound_clicks_ctr": ACTION_LIST_TYPE,
    "created_time": "string",
}
RAW_ACCOUNT_SCHEMA: Schema = dict.fromkeys(
    ("account_id", "date_start", "date_stop", "frequency", "impressions", "reach"),
    "string",
)
AD_FEED_SCHEMA: Schema = {**ENVELOPE_SCHEMA, "pos": "int", **RAW_AD_SCHEMA}
ACCOUNT_FEED_SCHEMA: Schema = {**ENVELOPE_SCHEMA, "pos": "int", **RAW_ACCOUNT_SCHEMA}

LOAD_RUN_SCHEMA: Schema = {
    "run_id": "bigint",
    "request_account_id": "string",
    "started_at": "timestamp",
    "days_back": "int",
    "landed_as": "string",
}
ROSTER_SCHEMA: Schema = {"priority": "bigint", "alias": "string", "creator": "string"}

# Video counters: plays of at least three seconds, and completed plays.
VIDEO_VIEWS_COLUMN = "video_watched_actions"
THRUPLAYS_COLUMN = "video_thruplay_watched_actions"

# The seven additive measures and the six daily ratios derived from them.
MEASURES_SCHEMA: Schema = {
    "impressions": "bigint",
    "spend": MONEY_TYPE,
    "clicks": "bigint",
    "purchases": "bigint",
    "purchase_value": MONEY_TYPE,
    THRUPLAYS_COLUMN: "bigint",
    VIDEO_VIEWS_COLUMN: "bigint",
}
DAILY_RATIOS_SCHEMA: Schema = {
    "cvr": RATE_TYPE,
    "cpa": MONEY_TYPE,
    "roas": RATE_TYPE,
    "hook_rate": RATE_TYPE,
    "hold_rate": RATE_TYPE,
    "cost_per_hook": MONEY_TYPE,
}
PERIOD_SCHEMA: Schema = {"date_start": "date", "date_stop": "date"}

AD_RECORD_SCHEMA: Schema = {
    **dict.fromkeys(IDENTITY_COLUMNS, "string"),
    **PERIOD_SCHEMA,
    "month_year": "string",
    "ad_created_time": "date",
    **MEASURES_SCHEMA,
    "video_view": "bigint",
    **DAILY_RATIOS_SCHEMA,
    "outbound_ctr": RATE_TYPE,
    "creator_1": "string",
    "creator_2": "string",
    "fetched_at": "timestamp",
}
ACCOUNT_RECORD_SCHEMA: Schema = {
    "account_id": "string",
    **PERIOD_SCHEMA,
    "month_year": "string",
    "frequency": RATE_TYPE,
    "impressions": "bigint",
    "reach": "bigint",
    "fetched_at": "timestamp",
}

# The 15 monthly dashboard metrics.
SUMMARY_MEASURES_SCHEMA: Schema = {
    "total_spend": MONEY_TYPE,
    "total_impressions": "bigint",
    "total_purchases": "bigint",
    "total_purchase_value": MONEY_TYPE,
    "total_clicks": "bigint",
    "avg_reach": "bigint",
    "avg_roas": RATE_TYPE,
    "avg_cpa": MONEY_TYPE,
    "avg_cvr": RATE_TYPE,
    "avg_hook_rate": RATE_TYPE,
    "avg_hold_rate": RATE_TYPE,
    "avg_cost_per_hook": MONEY_TYPE,
    "avg_outbound_ctr": RATE_TYPE,
    "avg_frequency": RATE_TYPE,
    "champion_ads_count": "bigint",
}

AD_DAY_SCHEMA: Schema = {
    "id": "string",
    **AD_RECORD_SCHEMA,
    "created_at": "timestamp",
    "updated_at": "timestamp",
}
ACCOUNT_DAY_SCHEMA: Schema = {
    "id": "string",
    **ACCOUNT_RECORD_SCHEMA,
    "updated_at": "timestamp",
}
SUMMARY_SCHEMA: Schema = {
    "id": "string",
    "month_year": "string",
    **SUMMARY_MEASURES_SCHEMA,
    "updated_at": "timestamp",
}

# Fact table exports omit columns that can be derived from the remaining ones.
DERIVED_COLUMNS = (
    "month_year",
    "video_view",
    *DAILY_RATIOS_SCHEMA,
    "creator_1",
    "creator_2",
)
EXPORTED_AD_DAY_SCHEMA: Schema = {
    name: dtype for name, dtype in AD_DAY_SCHEMA.items() if name not in DERIVED_COLUMNS
}
EXPORTED_ACCOUNT_DAY_SCHEMA: Schema = {
    name: dtype
    for name, dtype in ACCOUNT_DAY_SCHEMA.items()
    if name not in DERIVED_COLUMNS
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for readers, ``struct<...>`` types and ``CREATE TABLE``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
