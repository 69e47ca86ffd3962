"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 1024


def magnitude_bucket(amount: str) -> Column:
    """Map a positive amount to a log-scale bucket under 0.1 percent wide. The mapping is monotonically non-decreasing."""
    return F.expr(f"floor(log2({amount}) * {BUCKETS_PER_DOUBLING})")


def with_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_before`` (the sum over the group's preceding rows) and ``<measure>_total``.

    A window partitioned by group would send all its rows to one task. Instead, ``bucket`` splits each group into
    ranges, which must be consecutive in ``order_by`` order. Each bucket is summed independently, and only one row
    per bucket enters the group-level window. Null is treated as a regular group key.
    """
    bucketed_df = df.withColumn("piece", F.struct(*group_keys, bucket.alias("band")))
    group_window = Window.partitionBy(
        *(f"piece.{name}" for name in group_keys)
    ).orderBy("piece.band")
    preceding_buckets_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows_window = (
        Window.partitionBy("piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    offsets = (
        bucketed_df.groupBy("piece")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "piece",
            *(
                F.sum(name).over(preceding_buckets_window).alias(f"{name}_offset")
                for name in measures
            ),
            *(
                F.sum(name).over(all_buckets_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    return (
        bucketed_df.withColumns(
            {
                f"{name}_inside": F.sum(name).over(preceding_rows_window)
                for name in measures
            }
        )
        .join(offsets, "piece")
        .selectExpr(
            *df.columns,
            *(
                f"nvl({name}_offset, 0) + nvl({name}_inside, 0) AS {name}_before"
                for name in measures
            ),
            *(f"{name}_total" for name in measures),
        )
    )
