"""Month keys, UTC dates and date windows. Results never depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default lookback for a load, in days; most late purchases arrive within a week.
DEFAULT_DAYS_BACK = 7

EPOCH = date(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC timestamp."""
    return datetime.now(timezone.utc)


def date_or_today(day: date | None) -> date:
    """Return the given date, defaulting to today in UTC."""
    return day or utc_now().date()


def month_key_sql(date_col: str = "date_start") -> str:
    """Return SQL that formats a date as a YYYY-MM month key."""
    return f"substring(cast({date_col} AS string), 1, 7)"


def month_key(date_col: str = "date_start") -> Column:
    """Format a date as a YYYY-MM month key."""
    return F.expr(month_key_sql(date_col))


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month_year``. Each row is attributed entirely to the month in which its period starts."""
    return df.withColumn("month_year", month_key())


def month_index(month_col: str = "month_year") -> Column:
    """Convert a month key to an integer index, so that consecutive months differ by one."""
    return F.expr(
        f"int(substring({month_col}, 1, 4)) * 12 + int(substring({month_col}, 6, 2))"
    )


def next_month(month_col: str = "month_year") -> Column:
    """Return the key of the next calendar month."""
    return month_key(f"add_months(cast(concat({month_col}, '-01') AS date), 1)")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / 3600) * 3600)"
    )


def fetch_lag_days() -> Column:
    """Return the number of days from a row's report date to its UTC fetch date."""
    return F.datediff(utc_date("fetched_at"), "date_start")


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[str]:
    """Collect the distinct non-null dates of a column or expression as sorted YYYY-MM-DD strings.

    Dates have low cardinality, so the result is safe to collect to the driver.
    """
    dates = (
        df.selectExpr(f"string(date({date_col})) AS day")
        .where("day IS NOT NULL")
        .distinct()
    )
    return sorted(row.day for row in dates.collect())


def is_in_dates(date_col: str, dates: Iterable[str]) -> Column:
    """Return a filter that matches the given YYYY-MM-DD dates and supports Parquet predicate pushdown."""
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(dates))
    return F.expr(f"{date_col} IN ({date_literals})" if date_literals else "false")


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def lookback(
        cls, days_back: int = DEFAULT_DAYS_BACK, as_of: date | None = None
    ) -> DateWindow:
        """Return the window covering ``as_of`` (default today) and the preceding ``days_back`` days."""
        if days_back < 0:
            raise ValueError(f"days_back must not be negative, got {days_back}")
        last = date_or_today(as_of)
        return cls(last - timedelta(days=days_back), last)

    @classmethod
    def month_of(cls, day: date) -> DateWindow:
        """Return the full calendar month that contains ``day``."""
        first = day.replace(day=1)
        return cls(
            first, (first + timedelta(days=31)).replace(day=1) - timedelta(days=1)
        )

    def holds(self, date_col: str = "date_start") -> Column:
        """Return a range filter for dates in the window that supports Parquet predicate pushdown."""
        return F.expr(
            f"({date_col}) >= DATE'{self.first}' AND ({date_col}) <= DATE'{self.last}'"
        )


def filter_to_month(df: DataFrame, day: date) -> DataFrame:
    """Filter daily rows to the month that contains ``day``.

    The month key enables partition pruning; the date range skips row groups in unpartitioned tables.
    """
    return df.where(f"month_year = '{day:%Y-%m}'").where(
        DateWindow.month_of(day).holds()
    )
