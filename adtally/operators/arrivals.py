"""Deduplicate repeated fetches of the same reporting day.

A report row is a cumulative snapshot of its day, not an increment, so only the latest arrival counts.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.schemas import ARRIVAL_SCHEMA, POSITION_COLUMNS

KEY_HASH = "key_hash"


def with_key_hash(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add a hash of the key columns, for use as the leading key in windows and joins.

    Spark sorts fastest when the eight-byte prefix of the first sort key distinguishes rows, but platform ids
    share a common prefix. The key columns are still compared, so hash collisions are harmless.
    """
    return df.withColumn(KEY_HASH, F.xxhash64(*key_columns))


def get_latest_records(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Iterable[str] = tuple(ARRIVAL_SCHEMA),
) -> DataFrame:
    """Return the latest record for each key, with all its columns plus :data:`KEY_HASH`.

    Spark applies the one-row window limit both before and after the shuffle, so even a skewed key
    shuffles only one row per task. A subsequent join on the hash and the key needs no further shuffle.
    """
    latest_first = Window.partitionBy(KEY_HASH, *key_columns).orderBy(
        *(F.desc(name) for name in order_by)
    )
    ranked = with_key_hash(df, key_columns).withColumn(
        "recency", F.row_number().over(latest_first)
    )
    return ranked.where("recency = 1").drop("recency")


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row for each position in each response."""
    return df.dropDuplicates(list(POSITION_COLUMNS))
