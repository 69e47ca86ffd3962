"""Sum aggregations that preserve column names and the decimal type of monetary columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schemas import MEASURES_SCHEMA, MONEY_TYPE


def _typed(sum_expr: str, name: str) -> Column:
    if MEASURES_SCHEMA.get(name) == MONEY_TYPE:
        sum_expr = f"cast({sum_expr} AS {MONEY_TYPE})"
    return F.expr(f"{sum_expr} AS {name}")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, ignoring nulls. The result is null if there are no non-null values."""
    return [_typed(f"sum({name})", name) for name in names]


def sum_columns_or_zero(*names: str) -> list[Column]:
    """Sum each column, treating nulls as 0."""
    return [_typed(f"coalesce(sum({name}), 0)", name) for name in names]


def to_money(amount: str) -> Column:
    """Cast a SQL expression to ``MONEY_TYPE``."""
    return F.expr(f"cast({amount} AS {MONEY_TYPE})")


def to_cents(amount: str) -> Column:
    """Convert a monetary amount to integer cents, which window functions sum much faster than decimals."""
    return F.expr(f"cast({amount} * 100 AS bigint)")


def from_cents(amount: str) -> Column:
    """Convert integer cents to a monetary amount."""
    return to_money(f"({amount}) * 0.01")
