"""Publish the store's three tables to the dashboard database, which has its own champion view."""

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.champion import DEFAULT_CHAMPION_RULE, ChampionRule
from adtally.functions.literals import exact
from adtally.operators.rollups import build_monthly_ratios
from adtally.schemas import (
    IDENTITY_COLUMNS,
    MEASURES_SCHEMA,
    MONEY_TYPE,
    POSITION_COLUMNS,
)
from adtally.sinks.database import Database, read_rows
from adtally.sinks.table import TableSpec
from adtally.sources.landing import Landing
from adtally.store.load import LoadResult, load_landed
from adtally.store.store import ACCOUNT_TABLE, AD_TABLE, SUMMARY_TABLE, Store
from adtally.store.views import CHAMPION_VIEW

logger = logging.getLogger(__name__)

# Publish the fact tables first so that the summary is never newer than they are.
PUBLISHED_TABLES = (AD_TABLE, ACCOUNT_TABLE, SUMMARY_TABLE)
CHAMPION_GROUP_COLUMNS = ("month_year", *IDENTITY_COLUMNS)


def prepare(database: Database, rule: ChampionRule = DEFAULT_CHAMPION_RULE) -> None:
    """Create any missing tables with their declared columns and constraints, then create the champion view."""
    for spec in PUBLISHED_TABLES:
        columns = {
            name: dtype
            for name, dtype in spec.schema.items()
            if name not in POSITION_COLUMNS
        }
        database.create_table(
            spec.name, columns, spec.primary_key, spec.key, spec.required
        )
        database.execute(
            f"CREATE INDEX IF NOT EXISTS {spec.name}_by_month ON {spec.name} (month_year)"
        )
    database.execute(
        f"{database.create_view} {CHAMPION_VIEW} AS {_champion_query(rule)}"
    )


def publish(
    database: Database, ad_days: DataFrame, account_days: DataFrame, summary: DataFrame
) -> DataFrame:
    """Upsert the given rows into the three database tables.

    Returns reconciliation counts per table and month: the rows sent and the rows now in the database.
    """
    prepare(database)
    tables = zip(PUBLISHED_TABLES, (ad_days, account_days, summary))
    return reduce(
        DataFrame.union, [_publish_table(database, spec, df) for spec, df in tables]
    )


def publish_written_rows(database: Database, load_result: LoadResult) -> None:
    """Upsert only the rows that a load wrote. If interrupted, rerunning the load resends all of them."""
    for spec in PUBLISHED_TABLES:
        if spec.name in load_result.written:
            _write_rows(
                database, spec, load_result.written[spec.name].drop(*POSITION_COLUMNS)
            )


def load_and_publish(
    store: Store, landing: Landing, database: Database, **options
) -> LoadResult:
    """Run :func:`~adtally.store.load.load_landed` with ``options`` (e.g. ``days_back``, ``as_of``), then publish."""
    prepare(database)
    load_result = load_landed(store, landing, **options)
    publish_written_rows(database, load_result)
    return load_result


def read_published_champions(
    spark: SparkSession, database: Database, months: Iterable[str]
) -> DataFrame:
    """Read the database's champion view for the given months, using one task per month."""
    columns = {
        **dict.fromkeys(CHAMPION_GROUP_COLUMNS, "string"),
        **MEASURES_SCHEMA,
        **dict.fromkeys(build_monthly_ratios(), "double"),
    }
    return read_rows(
        spark, database, CHAMPION_VIEW, columns, "month_year", sorted(months)
    )


def _write_rows(
    database: Database, spec: TableSpec, df: DataFrame, in_bulk: bool = False
) -> None:
    # Sort by id prefix for index page locality, then by month to cluster rows for the champion view.
    sort_keys = F.substring(spec.primary_key, 1, 2), "month_year"
    if in_bulk:
        write_stats = database.fill(
            df, spec.name, spec.primary_key, spec.key, sort_keys
        )
    else:
        write_stats = database.upsert(df, spec.name, spec.key, sort_keys)
    logger.info(
        "%s: sent %d rows in %d batches",
        spec.name,
        write_stats.rows,
        write_stats.batches,
    )


def _publish_table(database: Database, spec: TableSpec, df: DataFrame) -> DataFrame:
    _write_rows(database, spec, df, in_bulk=True)
    count_query = (
        f"SELECT count(*) FROM {spec.name} WHERE month_year = {database.placeholder}"
    )
    sent_counts = df.groupBy("month_year").count().collect()
    reconciliation = [
        (month, count, database.execute(count_query, month)[0][0])
        for month, count in sent_counts
    ]
    schema = "month_year string, rows_sent bigint, rows_in_database bigint"
    return df.sparkSession.createDataFrame(reconciliation, schema).select(
        F.lit(spec.name).alias("table_name"), "*"
    )


def _champion_query(rule: ChampionRule) -> str:
    """Build portable champion view SQL. Money is summed and compared in integer cents, as SQLite would use floats."""

    def sum_sql(name: str) -> str:
        return (
            f"sum(CAST(round({name} * 100) AS bigint))"
            if MEASURES_SCHEMA[name] == MONEY_TYPE
            else f"sum({name})"
        )

    def as_double(name: str) -> str:
        return f"CAST({name} AS double precision)"

    group_columns, (roas_numerator, roas_denominator) = (
        ", ".join(CHAMPION_GROUP_COLUMNS),
        exact(rule.min_roas).as_integer_ratio(),
    )
    totals = (
        f"{sum_sql(name)}{' / 100.0' * (dtype == MONEY_TYPE)} AS {name}"
        for name, dtype in MEASURES_SCHEMA.items()
    )
    ratios = (
        f"{'100 * ' * ratio.in_percent}{as_double(ratio.dividend)} / nullif({as_double(ratio.divisor)}, 0) AS {name}"
        for name, ratio in build_monthly_ratios().items()
    )
    spend = sum_sql("spend")
    roas_margin = f"{roas_denominator} * {sum_sql('purchase_value')} - {roas_numerator} * {sum_sql('spend')}"
    return f"""
        SELECT {group_columns}, {", ".join(MEASURES_SCHEMA)}, {", ".join(ratios)}
        FROM (
            SELECT {group_columns}, {", ".join(totals)}, sum({as_double("outbound_ctr")} * impressions) AS weighted_ctr
            FROM {AD_TABLE.name}
            GROUP BY {group_columns}
            HAVING {spend} > {exact(rule.min_spend) * 100:f}
                AND ({spend} > 0 AND {roas_margin} > 0 OR {spend} < 0 AND {roas_margin} < 0)
        ) AS totals
        ORDER BY month_year DESC, roas DESC
    """
