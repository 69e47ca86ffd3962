"""Upsert source rows into a target table by key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.arrivals import KEY_HASH, with_key_hash
from adtally.schemas import ARRIVAL_SCHEMA

# SQL expressions that populate the audit columns during a merge, for tables that have them.
AUDIT_COLUMNS = {
    "id": "if(old IS NULL, uuid(), old.id)",
    "created_at": "if(old IS NULL, run_time, old.created_at)",
    "updated_at": "run_time",
}


def get_upserted_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Return the inserted and updated rows with their post-merge values.

    Each side must have one row per key. A source row fully overwrites the target row, nulls included, unless the
    target row arrived later, so replaying old input cannot overwrite newer data. A null fetch time in the source
    defaults to ``run_time``. Updates preserve ``id`` and ``created_at``, and ``updated_at`` is set on every
    write, even if no value changed. Only keys, ids and time columns are read from the target.
    """
    arrival_columns = [name for name in ARRIVAL_SCHEMA if name in target_df.columns]
    metadata_columns = [
        name
        for name in target_df.columns
        if name in (*arrival_columns, "id", "created_at")
    ]
    existing_df = with_key_hash(target_df, key_columns).selectExpr(
        KEY_HASH, *key_columns, f"struct({', '.join(metadata_columns)}) AS old"
    )

    incoming_df = (
        source_df
        if KEY_HASH in source_df.columns
        else with_key_hash(source_df, key_columns)
    )
    incoming_df = incoming_df.withColumn("run_time", F.lit(run_time))
    if arrival_columns:
        incoming_df = incoming_df.withColumn(
            "fetched_at", F.expr("nvl(fetched_at, run_time)")
        )
    # Nulls sort first in struct comparisons, so a target row that is missing or has null arrival columns is never newer.
    upsert_condition = f"struct({', '.join(f'old.{name}' for name in arrival_columns)}) <= struct({', '.join(arrival_columns)})"
    merged_df = incoming_df.join(existing_df, [KEY_HASH, *key_columns], "left").where(
        upsert_condition
    )
    return merged_df.selectExpr(
        *(f"{AUDIT_COLUMNS.get(name, name)} AS {name}" for name in target_df.columns)
    )
