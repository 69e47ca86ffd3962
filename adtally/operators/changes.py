"""Detect state changes between consecutive rows, in histories of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_changes(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str], period: Column
) -> DataFrame:
    """Track changes to the struct column ``state`` for each key, with rows sorted by ``order_by``.

    Adds ``previous``, the state of the preceding row (null for the first), and ``changes``, the running
    count of state changes up to and including this row.

    To avoid sending a key's entire history to one task, it is partitioned by ``period``, such as the hour or the
    month, which must sort consistently with ``order_by``. Each period is processed independently, and one summary
    row per period then carries the last state and the change count forward to the next. Rows with a null key
    column or period are dropped.
    """
    partition_columns = [*key_columns, "period"]
    period_window = Window.partitionBy(*partition_columns).orderBy(*order_by)
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    period_changes = (
        df.withColumn("period", period)
        # The join would infer this filter on one side only, which would prevent shuffle reuse between the two sides.
        .where(" AND ".join(f"{name} IS NOT NULL" for name in partition_columns))
        .withColumns(
            {
                "previous": F.lag("state").over(period_window),
                "closes": F.lead("period").over(period_window).isNull(),
            }
        )
        .withColumn(
            "changes", F.expr("count_if(state != previous)").over(running_window)
        )
    )

    key_window = Window.partitionBy(*key_columns).orderBy("period")
    cumulative_changes = F.expr("sum(changes + if(opening != carried, 1, 0))").over(
        key_window
    )
    period_boundaries = (
        period_changes.withColumn("opening", F.first("state").over(running_window))
        .where("closes")
        .withColumn("carried", F.lag("state").over(key_window))
        .select(
            *partition_columns,
            "carried",
            (cumulative_changes - F.col("changes")).alias("earlier_changes"),
        )
        .where("carried IS NOT NULL")
    )
    updates = {
        "previous": F.expr("nvl(previous, carried)"),
        "changes": F.expr("changes + nvl(earlier_changes, 0)"),
    }
    return (
        period_changes.join(period_boundaries, partition_columns, "left")
        .withColumns(updates)
        .drop("period", "closes", "carried", "earlier_changes")
    )
