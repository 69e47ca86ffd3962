"""Upsert tables into the relational database that dashboards read.

Spark's JDBC writer can only append or overwrite, so the executors send ``INSERT ... ON CONFLICT``
statements through a DB-API connection instead. PostgreSQL and SQLite both support this syntax.

SQLite allows one writer at a time, and a commit rewrites every modified page. With random ids, a small
transaction rewrites one index page per row. SQLite tasks therefore stage their rows in parallel, then each
takes the write lock and upserts all its batches in one transaction, sorted for page locality.

No sort order suits both the id index and the unique key index. Loading a full table range-partitioned by key
would rewrite the id index in every transaction, so bulk loads partition by id and build the other indexes once.
"""

from __future__ import annotations

import sqlite3
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched
from math import ceil
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from adtally.operators.conform import conform_to_schema
from adtally.schemas import Schema, to_ddl

# Serialize this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per upsert batch.
BATCH_ROWS = 500

# Rows per SQLite transaction, and a page cache large enough for their range of the unique key index.
STAGED_ROWS = 1_000_000
CACHE_KIB = 128 * 1024

# Rows per bulk load transaction. These share no pages, so small transactions cost no more and buffer fewer rows.
BULK_LOAD_ROWS = 250_000

# SQLite worker threads for index sorting, and the memory each uses before spilling to disk.
SORT_THREADS = 3
SORT_KIB = 16 * 1024

# Columns that are set on insert and never updated.
INSERT_ONLY_COLUMNS = ("id", "created_at")

# Spark-to-SQL type mapping, for types whose names differ.
COLUMN_TYPES = {
    "string": "text",
    "timestamp": "timestamp with time zone",
    "double": "double precision",
}


class WriteStats(NamedTuple):
    """Number of rows and batches written to the database."""

    rows: int
    batches: int


@dataclass(frozen=True)
class Database:
    """Connection settings and write operations for an external database.

    ``connect`` opens a DB-API connection and is called on the executors, for example
    ``Database(partial(psycopg.connect, dsn))``. ``connections`` is the number of concurrent writers.
    ``as_text`` sends decimals, dates and timestamps as text, for drivers that do not support those types.
    ``staged_rows`` (SQLite only) is the approximate row limit per transaction. If unset, each batch is committed.
    """

    connect: Callable[[], Any]
    placeholder: str = "%s"
    create_view: str = "CREATE OR REPLACE VIEW"
    as_text: bool = False
    connections: int = 8
    batch_rows: int = BATCH_ROWS
    staged_rows: int | None = None

    @classmethod
    def sqlite(
        cls, path: str, staged_rows: int | None = STAGED_ROWS, **settings: int
    ) -> Database:
        """Configure an SQLite database. All executors must be able to access and lock the file."""
        dialect = {
            "placeholder": "?",
            "create_view": "CREATE VIEW IF NOT EXISTS",
            "as_text": True,
        }
        return cls(
            partial(sqlite3.connect, path, timeout=3600),
            staged_rows=staged_rows,
            **dialect,
            **settings,
        )

    def execute(self, statement: str, *parameters: str) -> list[tuple]:
        """Execute and commit one statement, and return any result rows."""
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(statement, parameters)
            rows = cursor.fetchall() if cursor.description else []
            connection.commit()
            return rows

    def create_table(
        self,
        table: str,
        schema: Schema,
        primary_key: str,
        key: Sequence[str],
        required: Sequence[str],
    ) -> None:
        """Create a table with PRIMARY KEY, UNIQUE and NOT NULL constraints if it does not exist."""
        column_defs = (
            f"{name} {COLUMN_TYPES.get(dtype, dtype)}{' NOT NULL' * (name in required)}"
            for name, dtype in schema.items()
        )
        self.execute(
            f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(column_defs)}, {_key_constraints_sql(primary_key, key)})"
        )

    def upsert(
        self,
        rows: DataFrame,
        table: str,
        key: Sequence[str],
        order_by: Sequence[Column | str] = (),
    ) -> WriteStats:
        """Upsert rows by unique key, in batches. Each partition is sorted by ``order_by``, then by key.

        Each key belongs to one partition, so tasks never contend for row locks. The write is
        idempotent, so a failed task or interrupted job can safely be retried.
        """
        updates = (
            f"{name} = excluded.{name}"
            for name in rows.columns
            if name not in (*key, *INSERT_ONLY_COLUMNS)
        )
        conflict = f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {', '.join(updates)}"
        if self.staged_rows:
            num_partitions = max(
                self.connections, ceil(rows.count() / self.staged_rows)
            )
            partitioned_df = rows.repartitionByRange(num_partitions, *key)
            partition_writer = _write_partition_staged
        else:
            partitioned_df = rows.repartition(self.connections, *key)
            partition_writer = _write_partition
        return self._write(
            partitioned_df.sortWithinPartitions(*order_by, *key),
            table,
            partition_writer,
            conflict,
        )

    def fill(
        self,
        rows: DataFrame,
        table: str,
        primary_key: str,
        key: Sequence[str],
        order_by: Sequence[Column | str] = (),
    ) -> WriteStats:
        """Bulk load a full table. Like :meth:`upsert`, but runs in linear time for an empty SQLite table.

        Rows are loaded into a staging table without the unique key, which is indexed and swapped in within one
        transaction. The target thus always enforces its constraints, and stays empty if the job fails. On a
        duplicate id or key, or if another writer commits first, the staging table is dropped and the rows are upserted.
        """
        column_defs = self.staged_rows and self._columns_if_empty(
            table, _key_constraints_sql(primary_key, key)
        )
        if column_defs:
            staging_table = f"{table}_{uuid.uuid4().hex}"
            spark = rows.sparkSession
            num_partitions = max(
                self.connections,
                ceil(rows.count() / min(self.staged_rows, BULK_LOAD_ROWS)),
            )
            partitioned_df = rows.repartitionByRange(
                num_partitions, primary_key
            ).sortWithinPartitions(*order_by, *key)
            self.execute(
                f"CREATE TABLE {staging_table} ({column_defs}, PRIMARY KEY ({primary_key}))"
            )
            try:
                stats = self._write(
                    partitioned_df,
                    staging_table,
                    _write_partition_staged,
                    f"ON CONFLICT ({primary_key}) DO NOTHING",
                )
                # SQLite sorts in the calling process, so build the indexes on an executor, which has scratch space.
                promote_fn = partial(
                    _promote_staging_table, self, staging_table, table, key, stats.rows
                )
                [result] = (
                    spark.range(1, numPartitions=1)
                    .mapInArrow(promote_fn, "adopted boolean")
                    .collect()
                )
                if result.adopted:
                    return stats
            finally:
                self.execute(f"DROP TABLE IF EXISTS {staging_table}")
        return self.upsert(rows, table, key, order_by)

    def _columns_if_empty(self, table: str, constraints_sql: str) -> str | None:
        """Return an SQLite table's column definitions if it is empty and its DDL ends with ``constraints_sql``."""
        prefix = f"CREATE TABLE {table} ("
        suffix = f", {constraints_sql})"
        for (ddl,) in self.execute(
            "SELECT sql FROM sqlite_master WHERE type = 'table' AND name = ?", table
        ):
            # Triggers must fire for each inserted row, so they rule out a table swap.
            in_use_sql = f"SELECT 1 FROM {table} UNION ALL SELECT 1 FROM sqlite_master WHERE type = 'trigger' LIMIT 1"
            if (
                ddl.startswith(prefix)
                and ddl.endswith(suffix)
                and not self.execute(in_use_sql)
            ):
                return ddl.removeprefix(prefix).removesuffix(suffix)
        return None

    def _write(
        self, rows: DataFrame, table: str, partition_writer: Callable, conflict: str
    ) -> WriteStats:
        """Write each partition, preserving the existing partitioning and row order."""
        if self.as_text:
            rows = rows.selectExpr(
                *(f"{_as_text(name, dtype)} AS {name}" for name, dtype in rows.dtypes)
            )
        write_fn = partial(partition_writer, self, table, rows.columns, conflict)
        partition_stats = rows.mapInArrow(
            write_fn, "rows bigint, batches bigint"
        ).collect()
        return WriteStats(
            sum(stats.rows for stats in partition_stats),
            sum(stats.batches for stats in partition_stats),
        )


def read_rows(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: Schema,
    column: str,
    values: Sequence[str],
) -> DataFrame:
    """Read the rows of a table or view whose text ``column`` is in ``values``, splitting the values across executors."""
    statement = f"SELECT {', '.join(schema)} FROM {table} WHERE {column} = {database.placeholder}"
    indices_df = spark.range(len(values), numPartitions=database.connections)
    read_fn = partial(_read_partition, database, statement, values, list(schema))
    return conform_to_schema(
        indices_df.mapInArrow(read_fn, to_ddl(dict.fromkeys(schema, "string"))), schema
    )


def _key_constraints_sql(primary_key: str, key: Sequence[str]) -> str:
    return f"PRIMARY KEY ({primary_key}), UNIQUE ({', '.join(key)})"


def _as_text(name: str, dtype: str) -> str:
    if dtype == "timestamp":
        return f"concat(string(timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ'1970-01-01')), '+00:00')"
    return f"string({name})" if dtype.startswith(("decimal", "date")) else name


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples. Strings and non-null integers convert much faster through NumPy."""

    def to_list(column: pa.Array) -> list:
        use_numpy = column.type == pa.string() or (
            pa.types.is_integer(column.type) and not column.null_count
        )
        return (
            column.to_numpy(zero_copy_only=False).tolist()
            if use_numpy
            else column.to_pylist()
        )

    for batch in batches:
        yield from zip(*map(to_list, batch.columns))


def _write_partition(
    database: Database,
    table: str,
    names: list[str],
    conflict: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition with one transaction per batch, and yield the row and batch counts."""
    placeholders = ", ".join(database.placeholder for _ in names)
    statement = (
        f"INSERT INTO {table} ({', '.join(names)}) VALUES ({placeholders}) {conflict}"
    )
    row_count = batch_count = 0
    with closing(database.connect()) as connection:
        for chunk in batched(_iter_tuples(batches), database.batch_rows):
            connection.cursor().executemany(statement, chunk)
            connection.commit()
            row_count, batch_count = row_count + len(chunk), batch_count + 1
    yield pa.RecordBatch.from_pydict({"rows": [row_count], "batches": [batch_count]})


def _write_partition_staged(
    database: Database,
    table: str,
    names: list[str],
    conflict: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Like :func:`_write_partition`, but in one transaction. Rows are staged in a temp table, which needs no lock."""
    columns = ", ".join(names)
    placeholders = ", ".join("?" for _ in names)
    batch_sql = f"SELECT * FROM staged_rows WHERE rowid > ? ORDER BY rowid LIMIT {database.batch_rows}"
    # A failure rolls back the whole transaction, so SQLite does not need a separate statement journal.
    statement = f"INSERT OR ROLLBACK INTO {table} ({columns}) {batch_sql} {conflict}"
    with closing(database.connect()) as connection:
        connection.execute(f"PRAGMA main.cache_size = -{CACHE_KIB}")
        connection.execute(
            f"CREATE TEMPORARY TABLE staged_rows AS SELECT {columns} FROM {table} WHERE false"
        )
        row_count = connection.executemany(
            f"INSERT INTO staged_rows VALUES ({placeholders})", _iter_tuples(batches)
        ).rowcount
        connection.commit()
        offsets = range(0, row_count, database.batch_rows)
        for offset in offsets:
            connection.execute(statement, (offset,))
        connection.commit()
    yield pa.RecordBatch.from_pydict({"rows": [row_count], "batches": [len(offsets)]})


def _promote_staging_table(
    database: Database,
    draft: str,
    table: str,
    key: Sequence[str],
    rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the empty target with the staging table ``draft`` and rebuild its unique key and indexes.

    The swap is committed only if the staging row count equals ``rows`` and no unique index is violated.
    """
    for _ in batches:
        with closing(database.connect()) as connection:
            connection.execute(f"PRAGMA threads = {SORT_THREADS}")
            connection.execute(f"PRAGMA main.cache_size = -{SORT_KIB}")
            # Let views keep referencing the target table while it is briefly missing during the swap.
            connection.execute("PRAGMA legacy_alter_table = ON")
            connection.execute("BEGIN IMMEDIATE")
            can_promote_sql = f"SELECT (SELECT count(*) FROM {draft}) = {rows} AND NOT EXISTS (SELECT 1 FROM {table})"
            indexes_sql = "SELECT sql FROM sqlite_master WHERE type = 'index' AND tbl_name = ? AND sql IS NOT NULL"
            [(promoted,)], index_ddls = (
                connection.execute(can_promote_sql).fetchall(),
                connection.execute(indexes_sql, (table,)).fetchall(),
            )
            try:
                if promoted:
                    connection.execute(f"DROP TABLE {table}")
                    connection.execute(f"ALTER TABLE {draft} RENAME TO {table}")
                    connection.execute(
                        f"CREATE UNIQUE INDEX {draft}_key ON {table} ({', '.join(key)})"
                    )
                    for (index_ddl,) in index_ddls:
                        connection.execute(index_ddl)
                    connection.commit()
            except sqlite3.IntegrityError:
                promoted = False
        yield pa.RecordBatch.from_pydict({"adopted": [bool(promoted)]})


def _read_partition(
    database: Database,
    statement: str,
    values: Sequence[str],
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run the query for each value indexed by this partition, and yield the results as string columns."""
    with closing(database.connect()) as connection:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            cursor = connection.cursor()
            cursor.execute(statement, (values[index],))
            while rows := cursor.fetchmany(database.batch_rows):
                string_columns = (
                    [value if value is None else str(value) for value in column]
                    for column in zip(*rows)
                )
                yield pa.record_batch(
                    [pa.array(column, pa.string()) for column in string_columns], names
                )
