"""Prevent Spark from inlining an expensive column into downstream filters and projections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Force ``column`` to be evaluated once at this point in the plan, leaving the data unchanged.

    Predicate pushdown normally moves a filter below a computed column, duplicating the computation. The fused
    operators can also generate a method over 8,000 bytes, which the JVM never JIT-compiles and runs at
    a quarter of the speed. Exploding a single-element array blocks the pushdown and starts a new method.
    """
    return df.withColumn(column, F.expr(f"explode(array({column}))"))
