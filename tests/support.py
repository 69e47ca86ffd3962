"""Helpers for building small test inputs and comparing results."""

import inspect
import json
import math
import pkgutil
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from importlib import import_module
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from adtally import plans
from adtally.files import Folder
from adtally.functions.dates import with_month
from adtally.schemas import (
    ACTION_LIST_TYPE,
    EXPORTED_AD_DAY_SCHEMA,
    MONEY_TYPE,
    RATE_TYPE,
    Schema,
)
from adtally.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 2),
    RATE_TYPE: pa.decimal128(18, 4),
    ACTION_LIST_TYPE: pa.list_(
        pa.struct([("action_type", pa.string()), ("value", pa.string())])
    ),
}
DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
    'struct(action_type varchar, "value" varchar)[]': ACTION_LIST_TYPE,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every function in the ``plans`` package that takes ``(spark, data_dir)``, keyed by name."""
    modules = (
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def at(text: str) -> datetime:
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _typed(value, dtype: str):
    if value is None:
        return None
    if dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp"):
        return date.fromisoformat(value) if dtype == "date" else at(value)
    return value


def make_arrow_table(schema: Schema, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. Missing values become null; dates, timestamps and decimals may be given as strings."""
    typed_rows = [
        {name: _typed(row.get(name), dtype) for name, dtype in schema.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(
        typed_rows,
        pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in schema.items()),
    )


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def ad_days(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return with_month(make_df(spark, EXPORTED_AD_DAY_SCHEMA, rows))


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def entries(*pairs: tuple[str | None, str | None] | None) -> list[dict | None]:
    """Build an action list from ``(type, value)`` pairs."""
    return [pair and {"action_type": pair[0], "value": pair[1]} for pair in pairs]


def make_raw_row(day: str = "2025-01-10", **overrides) -> dict:
    """Build a valid ad or account feed row, without the ``pos`` column."""
    envelope = {
        "run_id": 1,
        "request_account_id": "act",
        "fetched_at": "2025-02-02",
        "page": 1,
    }
    return {**envelope, "ad_id": "A", "date_start": day, "date_stop": day, **overrides}


def assign_positions(*rows: dict) -> list[dict]:
    """Add a sequential ``pos`` to each feed row."""
    return [{"pos": pos, **row} for pos, row in enumerate(rows)]


def page(*rows, has_next: bool = False, **envelope) -> dict:
    body = json.dumps({"data": list(rows), "has_next": has_next})
    return {
        "run_id": 1,
        "request_account_id": "act",
        "fetched_at": "2025-02-02",
        "page": 1,
        "body": body,
        **envelope,
    }


def make_stored_row(day: str | date = "2025-01-10", **overrides) -> dict:
    """Build a row for the exported ad or account fact table."""
    return {
        "id": str(uuid.uuid4()),
        "ad_id": "A",
        "account_id": "act",
        "date_start": day,
        "date_stop": day,
        **overrides,
    }


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples for several, converting decimals to floats."""
    collected = rows.selectExpr(*columns).collect()
    records = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in collected
    ]
    return [
        row if len(columns) > 1 else row[0] for row in sorted(records, key=_nulls_first)
    ]


def _nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings. Keys omit the ``spark.sql`` prefix."""
    original_settings = {
        name: spark.conf.get(f"spark.sql.{name}", None) for name in settings
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(f"spark.sql.{name}")
            if value is not None:
                spark.conf.set(f"spark.sql.{name}", value)


class Stop(Exception):
    """Raised to simulate a job being killed."""


def crash_before_write(name: str) -> AbstractContextManager:
    """Simulate a crash after the named table or log has written its new files but before it commits them."""
    original_publish = Folder.publish

    def publish_or_crash(folder: Folder, draft: str, final: str) -> None:
        if name in folder.path.split("/")[-2:]:
            raise Stop(f"stopped before {name}")
        original_publish(folder, draft, final)

    return patch.object(Folder, "publish", publish_or_crash)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its ``(column, Spark type)`` pairs and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        dtypes = (str(dtype).lower() for dtype in result.types)
        return (
            list(
                zip(
                    result.columns,
                    (DUCKDB_TO_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes),
                )
            ),
            result.fetchall(),
        )


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, Row | tuple | list):
        return tuple(map(_plain, value))
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order. Floats are compared with a tolerance, all other values exactly."""

    def sort_rows(rows: Iterable) -> list[tuple]:
        return sorted(
            map(_plain, rows),
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got\n{row}\ninstead of\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows instead of {len(expected)}"


@contextmanager
def rows_written(folder: Path) -> Iterator[Counter]:
    """Count rows per table in the Parquet files added under ``folder`` during the ``with`` block."""
    existing_files = set(folder.rglob("*.parquet"))
    counts = Counter()
    yield counts
    for file in set(folder.rglob("*.parquet")) - existing_files:
        counts[file.relative_to(folder).parts[0]] += pq.read_metadata(file).num_rows
