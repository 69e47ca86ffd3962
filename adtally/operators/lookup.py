"""Join rows to per-key aggregates when the join key may be skewed."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` (one row per key) so that adaptive query execution can split skewed partitions.

    Spark only applies skew join optimization when both sides come directly from the join's own
    shuffles. An aggregate on the same key would reuse its partitioning, leaving each key in one task.
    Rebalancing it first prevents that, at the cost of shuffling one row per key.
    """
    return df.join(lookup_df.hint("rebalance"), list(join_keys), how)


def semi_join_null_safe(
    df: DataFrame, keys_df: DataFrame, non_null_columns: Collection[str] = ()
) -> DataFrame:
    """Left semi join ``df`` to ``keys_df`` on all columns of ``keys_df``, using null-safe equality.

    ``non_null_columns`` must never be null in ``df``. They use plain equality, so later steps keyed on them avoid a shuffle.
    """
    distinct_keys = (
        keys_df.selectExpr(*(f"{name} AS wanted_{name}" for name in keys_df.columns))
        .distinct()
        .hint("rebalance")
    )
    join_conditions = (
        f"{name} {'=' if name in non_null_columns else '<=>'} wanted_{name}"
        for name in keys_df.columns
    )
    return df.join(distinct_keys, F.expr(" AND ".join(join_conditions)), "left_semi")
