"""SQL interface to the store: the three tables, the ``champion_ads`` view and the ``safe_divide`` function.

The views are plain SQL that resolves each table's current version at query time, so they reflect commits
from any process and writers never need to refresh them.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.champion import DEFAULT_CHAMPION_RULE, ChampionRule
from adtally.functions.literals import file_table_sql, text_literal
from adtally.functions.ratios import EXACT_ROAS_SORT_KEYS
from adtally.operators.conform import create_empty_df
from adtally.operators.rollups import WEIGHTED_CTR, build_monthly_ratios
from adtally.schemas import IDENTITY_COLUMNS, MEASURES_SCHEMA, POSITION_COLUMNS
from adtally.sinks.table import Table
from adtally.store.store import Store

CHAMPION_VIEW = "champion_ads"

# DECIMAL(22, 6) is the widest operand type for which Spark keeps a scale of 16 in the quotient.
SAFE_DIVIDE_DDL = """safe_divide(dividend DECIMAL(22, 6), divisor DECIMAL(22, 6)) RETURNS DECIMAL(38, 16)
    COMMENT 'The decimal quotient, or null for a null or zero divisor'
    RETURN try_divide(dividend, divisor)"""


class SqlReader:
    """Runs SQL against a store, in an isolated session to avoid view and function name collisions."""

    def __init__(self, store: Store, rule: ChampionRule = DEFAULT_CHAMPION_RULE):
        self.session = store.spark.newSession()
        for name, value in store.spark.conf.getAll.items():
            if self.session.conf.isModifiable(name):
                self.session.conf.set(name, value)
        register_temp_views(Store(self.session, store.root, store.grain), rule)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the current state of the store."""
        return self.session.sql(statement)


def create_champion_view(
    spark: SparkSession, source_table: str, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> None:
    """Create the temporary champion view over ``source_table``, an ad-day table name or parenthesized subquery."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {CHAMPION_VIEW} AS {_champion_query(source_table, rule)}"
    )


def register_temp_views(
    store: Store, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> None:
    """Register the store as temporary views in its session."""
    _register_views(store, "TEMPORARY", "", rule)


def register_catalog_views(
    store: Store, database: str, rule: ChampionRule = DEFAULT_CHAMPION_RULE
) -> None:
    """Register the store as permanent views in ``database``, visible to every session that shares the catalog."""
    store.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {text_literal(f'{store.root}/catalog')}"
    )
    _register_views(store, "", f"{database}.", rule)


def _register_views(store: Store, scope: str, prefix: str, rule: ChampionRule) -> None:
    views = {table.spec.name: _current_rows_sql(table) for table in store.tables}
    views[CHAMPION_VIEW] = _champion_query(prefix + store.ad_table.spec.name, rule)
    for name, query in views.items():
        store.spark.sql(f"CREATE OR REPLACE {scope} VIEW {prefix}{name} AS {query}")
    store.spark.sql(f"CREATE OR REPLACE {scope} FUNCTION {prefix}{SAFE_DIVIDE_DDL}")


def _current_rows_sql(table: Table) -> str:
    """Build the SQL equivalent of :meth:`Table.read`. Partition pruning skips files outside the current version."""
    table.create()
    version, spec = table.version(), table.spec
    # Spark infers the schema from a data file, so even an empty table needs one.
    placeholder_dir = f"write=blank/{version.partition_of('1970-01-01')}"
    if not table.data.has(f"{placeholder_dir}/_SUCCESS"):
        empty_df = create_empty_df(table.spark, spec.schema).drop(*version.partition_by)
        empty_df.write.parquet(f"{table.data.path}/{placeholder_dir}", mode="append")

    partition_path_args = ", ".join(
        ["'/'", *(f"'{column}=' || {column}" for column in version.partition_by)]
    )
    writes_expr = f"try_element_at((SELECT writes FROM current_version), concat_ws({partition_path_args}))"
    columns = ", ".join(name for name in spec.schema if name not in POSITION_COLUMNS)
    dedup_key = ", ".join(dict.fromkeys([*spec.key, *version.partition_by]))
    return f"""
        WITH current_version AS (
            SELECT from_json(max_by(value, _metadata.file_name), 'writes map<string, array<string>>').writes AS writes
            FROM {file_table_sql(table.versions.path, "text")}
        ), stored AS (
            SELECT * FROM {file_table_sql(table.data.path)} WHERE array_contains({writes_expr}, write)
        )
        SELECT {columns} FROM stored WHERE size({writes_expr}) = 1
        UNION ALL
        SELECT {columns} FROM (
            SELECT *, row_number() OVER (PARTITION BY {dedup_key} ORDER BY write DESC) AS recency
            FROM stored WHERE size({writes_expr}) > 1
        ) WHERE recency = 1
    """


def _champion_query(source_table: str, rule: ChampionRule) -> str:
    group_columns = ", ".join(["month_year", *IDENTITY_COLUMNS])
    totals = ", ".join(
        f"cast(sum({name}) AS {data_type}) AS {name}"
        for name, data_type in MEASURES_SCHEMA.items()
    )
    ratios = ", ".join(
        f"{formula.sql} AS {name}" for name, formula in build_monthly_ratios().items()
    )
    return f"""
        SELECT {group_columns}, {", ".join(MEASURES_SCHEMA)}, {ratios}
        FROM (SELECT {group_columns}, {totals}, {WEIGHTED_CTR} FROM {source_table} GROUP BY {group_columns})
        WHERE {rule.sql}
        ORDER BY month_year DESC, {", ".join(f"{key} DESC" for key in EXACT_ROAS_SORT_KEYS)}, {", ".join(IDENTITY_COLUMNS)}
    """
