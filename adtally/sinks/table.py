"""A keyed Parquet table with atomic writes.

Overwriting Parquet in place loses rows if the job fails midway. Instead, every write goes to a new folder,
and a small versioned manifest then lists the folders that make up each partition::

    <table>/data/write=0000000007-<random>/month_year=2025-03/date_start=2025-03-09/part-....parquet
    <table>/versions/0000000007.json

Readers use the latest version, so they never see a partial write. A load writes only changed rows. When a
partition spans several folders, they are merged on read and the latest row for each key is returned. Such
partitions are compacted into one folder at a fixed version interval. Files are never modified or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adtally.files import Folder
from adtally.functions.dates import (
    collect_distinct_dates,
    month_key,
    is_in_dates,
    utc_now,
)
from adtally.operators.arrivals import KEY_HASH, get_latest_records
from adtally.operators.conform import conform_to_schema, create_empty_df
from adtally.operators.constraints import check_constraints
from adtally.operators.lookup import semi_join_null_safe
from adtally.operators.merge import get_upserted_rows
from adtally.schemas import Schema, to_ddl

GRAINS = ("month", "day")

# A table is compacted whenever its version number reaches a multiple of this.
COMPACT_EVERY = 16

# Skip rebalancing when rows are already evenly distributed and span at most this many table partitions.
FEW_PARTITIONS = 16

PartitionWrites = Mapping[str, list[str]]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and partitioning.

    ``key`` is unique, as is ``primary_key`` if set. The ``required`` columns are non-nullable.
    ``dated_by`` names the date column that ``month_year`` and the partitions derive from. The key must determine
    it, so that a row never changes partition. ``defaults`` holds SQL expressions for columns a write may omit.
    """

    name: str
    schema: Schema
    key: tuple[str, ...]
    dated_by: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    primary_key: str | None = None
    required: tuple[str, ...] = ()

    def check(self, df: DataFrame, existing_df: DataFrame) -> None:
        """Raise if ``df`` violates a constraint, either on its own or combined with ``existing_df``."""
        unique_constraints = (
            {self.primary_key: (self.primary_key,)} if self.primary_key else {}
        )
        check_constraints(
            self.name,
            df,
            existing_df,
            self.required,
            {**unique_constraints, "key": self.key},
        )


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the write ids for each partition, and the last micro-batch applied."""

    number: int
    partition_by: list[str]
    writes: PartitionWrites
    batch: int | None = None

    def partition_of(self, day: str) -> str:
        """Return the partition path for a YYYY-MM-DD date."""
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.partition_by, (day[:7], day))
        )

    def writes_around(self, days: Iterable[str] | None) -> PartitionWrites:
        """Return the writes for the partitions containing ``days``, or for all partitions if ``None``."""
        partitions = self.writes if days is None else set(map(self.partition_of, days))
        return {
            partition: write_ids
            for partition, write_ids in self.writes.items()
            if partition in partitions
        }

    def has_applied(self, batch_id: int | None) -> bool:
        """Return whether this version already includes the given micro-batch."""
        return (
            batch_id is not None and self.batch is not None and batch_id <= self.batch
        )


class Table:
    """The table defined by ``spec``, stored under ``<root>/<table name>``.

    ``grain`` is the partition granularity and only applies to a new table. Only one writer at a time is
    supported: if two start from the same version, the second fails and leaves the table unchanged.

    Every write is cast to the declared schema and rejected entirely if it violates a constraint. Pass
    ``checked`` for rows that are already validated, to avoid reading them again. Streaming callers
    pass a ``batch_id``, and micro-batches that were already applied are skipped.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, grain: str = "day"
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
        self.spark = spark
        self.spec = spec
        self.data = Folder(spark, f"{root}/{spec.name}/data")
        self.versions = Folder(spark, f"{root}/{spec.name}/versions")
        partition_by = (
            ["month_year", spec.dated_by][: GRAINS.index(grain) + 1]
            if spec.dated_by
            else []
        )
        self._known = TableVersion(0, partition_by, {})

    def version(self) -> TableVersion:
        """Return the current version. Its number is 0 if the table does not exist."""
        # Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        number, step = self._known.number, 1
        while step:
            if self.versions.has(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._known.number:
            self._known = TableVersion(
                **json.loads(self.versions.read_text(_version_file(number)))
            )
        return self._known

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        current_version = self.version()
        if current_version.number == 0:
            self._publish(current_version, {})

    def months(self) -> set[str]:
        """Return the months for which a date-partitioned table has rows."""
        return set(map(_parse_partition_month, self.version().writes))

    def read(
        self,
        months: Iterable[str] | None = None,
        keys: DataFrame | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the current or an earlier version, optionally limited to ``months``. Later writes do not affect the result.

        ``keys`` holds a subset of the key columns and filters the result with a semi join.
        """
        writes = (version or self.version()).writes
        if months is not None:
            selected_months = set(months)
            writes = {
                partition: write_ids
                for partition, write_ids in writes.items()
                if _parse_partition_month(partition) in selected_months
            }
        return self._read(writes, keys)

    def read_days(
        self, days: Iterable[str], keys: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but limited to the given YYYY-MM-DD dates."""
        return self._read_days(self.version(), list(days), keys)

    def append(
        self, df: DataFrame, batch_id: int | None = None, checked: bool = False
    ) -> DataFrame:
        """Append rows, superseding any with the same key, and return the written rows."""
        return self._append(self.version(), df, batch_id, checked, gather=True)

    def upsert(
        self,
        df: DataFrame,
        run_time: datetime | None = None,
        days: Iterable[str] | None = None,
        checked: bool = False,
    ) -> DataFrame:
        """Upsert rows as described in :func:`adtally.operators.merge.get_upserted_rows`, and return those written.

        Pass ``days`` to avoid an extra scan if all dates in ``df`` are already known.
        """
        spec, base = self.spec, self.version()
        if spec.dated_by:
            days = (
                collect_distinct_dates(df, spec.dated_by)
                if days is None
                else list(days)
            )
            existing_df = self._read_days(base, days)
        else:
            days, existing_df = [], self._read(base.writes)
        key_hash_schema = {KEY_HASH: "bigint"} if KEY_HASH in df.columns else {}
        incoming_df = conform_to_schema(
            df, {**spec.schema, **key_hash_schema}, spec.defaults
        )
        # Rows with a key hash have already been shuffled by key.
        should_rebalance = (
            not key_hash_schema
            or len(set(map(base.partition_of, days))) > FEW_PARTITIONS
        )
        return self._append(
            base,
            get_upserted_rows(
                existing_df, incoming_df, spec.key, run_time or utc_now()
            ),
            None,
            checked,
            should_rebalance,
        )

    def insert(self, df: DataFrame) -> None:
        """Insert rows as is. An id or key that already exists in the table is a constraint violation."""
        base = self.version()
        new_writes = self._write(base, df)
        self.spec.check(self._read(new_writes), self._read(base.writes))
        self._publish_on_top(base, new_writes)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows as is, skipping those whose key already exists in the table."""
        if self.version().writes:
            df = df.join(self.read(), list(self.spec.key), "left_anti")
            if df.isEmpty():
                return
        self.insert(df)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Iterable[str] | None = None,
        checked: bool = False,
    ) -> None:
        """Rewrite the partitions containing ``days`` (default all) by applying ``transform``, e.g. to delete rows."""
        base = self.version()
        old_writes = base.writes_around(days)
        self._replace(
            base,
            old_writes,
            transform,
            checked,
            gather=len(old_writes) > FEW_PARTITIONS,
        )

    def compact(self) -> None:
        """Compact each multi-folder partition into one folder, so it no longer needs merging on read."""
        base = self.version()
        if uncompacted_writes := {
            partition: write_ids
            for partition, write_ids in base.writes.items()
            if len(write_ids) > 1
        }:
            self._replace(
                base, uncompacted_writes, lambda df: df, checked=True, gather=True
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by replaced partitions and failed writes.

        A retention job can remove them while no write is running, once older readers have finished.
        """
        current_version = self.version()
        pattern = "/".join(
            [
                "write=[0-9]*",
                *(f"{column}=*" for column in current_version.partition_by),
            ]
        )
        all_folders = {
            f"{self.data.path}/{folder}" for folder in self.data.find(pattern)
        }
        return sorted(all_folders - set(self._folders(current_version.writes)))

    def _folders(self, writes: PartitionWrites) -> list[str]:
        pairs = (
            (write_id, partition)
            for partition, write_ids in writes.items()
            for write_id in write_ids
        )
        return [
            f"{self.data.path}/write={write_id}/{partition}".rstrip("/")
            for write_id, partition in pairs
        ]

    def _read(
        self, writes: PartitionWrites, keys: DataFrame | None = None
    ) -> DataFrame:
        def scan(selected_writes: PartitionWrites) -> DataFrame:
            reader = self.spark.read.schema(
                to_ddl({**self.spec.schema, "write": "string"})
            )
            scanned_df = reader.option("basePath", self.data.path).parquet(
                *self._folders(selected_writes)
            )
            return (
                scanned_df
                if keys is None
                else semi_join_null_safe(scanned_df, keys, self.spec.required)
            )

        df = None
        if compacted_writes := {
            partition: write_ids
            for partition, write_ids in writes.items()
            if len(write_ids) == 1
        }:
            df = scan(compacted_writes).selectExpr(*self.spec.schema)
        if uncompacted_writes := {
            partition: write_ids
            for partition, write_ids in writes.items()
            if len(write_ids) > 1
        }:
            # The key already determines the partition columns; including them lets month filters prune partitions.
            dedup_key = list(dict.fromkeys([*self.spec.key, *self._known.partition_by]))
            merged_df = get_latest_records(
                scan(uncompacted_writes), dedup_key, ["write"]
            ).selectExpr(*self.spec.schema)
            df = merged_df if df is None else df.union(merged_df)
        return create_empty_df(self.spark, self.spec.schema) if df is None else df

    def _read_days(
        self, version: TableVersion, days: list[str], keys: DataFrame | None = None
    ) -> DataFrame:
        return self._read(version.writes_around(days), keys).where(
            is_in_dates(self.spec.dated_by, days)
        )

    def _append(
        self,
        base: TableVersion,
        df: DataFrame,
        batch_id: int | None,
        checked: bool,
        gather: bool,
    ) -> DataFrame:
        new_writes = {} if base.has_applied(batch_id) else self._write(base, df, gather)
        df = self._read(new_writes)
        if not checked:
            self.spec.check(
                df, self._read(base.writes).join(df, list(self.spec.key), "left_anti")
            )
        self._publish_on_top(base, new_writes, batch_id)
        return df

    def _replace(
        self,
        base: TableVersion,
        old_writes: PartitionWrites,
        transform: Callable[[DataFrame], DataFrame],
        checked: bool,
        gather: bool,
    ) -> None:
        retained_writes = {
            partition: write_ids
            for partition, write_ids in base.writes.items()
            if partition not in old_writes
        }
        new_writes = self._write(base, transform(self._read(old_writes)), gather)
        if conflicting_partitions := sorted(retained_writes.keys() & new_writes.keys()):
            raise ValueError(
                f"{self.spec.name}: rows fall outside the partitions being rewritten: {conflicting_partitions}"
            )
        if not checked:
            self.spec.check(self._read(new_writes), self._read(retained_writes))
        self._publish(base, {**retained_writes, **new_writes})

    def _write(
        self, base: TableVersion, df: DataFrame, gather: bool = True
    ) -> PartitionWrites:
        """Write rows to a new folder whose name sorts after earlier ones, and return the partitions written.

        If ``gather`` is false, rows are not rebalanced and each task writes one file per table partition it holds.
        """
        write_id = f"{base.number + 1:010d}-{uuid.uuid4().hex}"
        folder = f"{self.data.path}/write={write_id}"
        if self.spec.dated_by:
            df = df.withColumn("month_year", month_key(self.spec.dated_by))
        if not base.partition_by:
            conform_to_schema(df, self.spec.schema, self.spec.defaults).write.parquet(
                folder
            )
            return {"": [write_id]}
        # Add missing columns last. Spark sizes tasks by compressed bytes, where these columns are
        # negligible, but they would take up their full width during the sort.
        df = conform_to_schema(
            df,
            {
                name: dtype
                for name, dtype in self.spec.schema.items()
                if name in df.columns
            },
        )
        # Rebalancing splits large partitions across many files and coalesces small ones. Sorting by date
        # lets readers skip row groups using Parquet statistics.
        if gather:
            df = df.hint("rebalance", *base.partition_by)
        sorted_df = df.sortWithinPartitions("month_year", self.spec.dated_by)
        sorted_df = conform_to_schema(sorted_df, self.spec.schema, self.spec.defaults)
        sorted_df.write.partitionBy(*base.partition_by).parquet(
            folder, compression="zstd"
        )
        pattern = "/".join(f"{column}=*" for column in base.partition_by)
        return {
            partition: [write_id]
            for partition in Folder(self.spark, folder).find(pattern)
        }

    def _publish_on_top(
        self,
        base: TableVersion,
        new_writes: PartitionWrites,
        batch_id: int | None = None,
    ) -> None:
        if new_writes:
            combined_writes = {
                partition: base.writes.get(partition, []) + write_ids
                for partition, write_ids in new_writes.items()
            }
            self._publish(base, {**base.writes, **combined_writes}, batch_id)
            if (base.number + 1) % COMPACT_EVERY == 0:
                self.compact()

    def _publish(
        self, base: TableVersion, writes: PartitionWrites, batch_id: int | None = None
    ) -> None:
        version = TableVersion(
            base.number + 1,
            base.partition_by,
            writes,
            base.batch if batch_id is None else batch_id,
        )
        self.versions.publish_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version


def _parse_partition_month(partition: str) -> str:
    return partition.split("/")[0].removeprefix("month_year=")


def _version_file(number: int) -> str:
    return f"{number:010d}.json"
