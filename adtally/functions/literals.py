"""Helpers for rendering Python values as SQL literals and identifiers."""

from decimal import Decimal

Number = Decimal | int | float | str


def exact(number: Number) -> Decimal:
    """Convert a number to ``Decimal`` via its string form, so that the float 5.1 stays exactly 5.1."""
    return Decimal(str(number))


def decimal_literal(number: Number) -> str:
    """Format a number as an exact SQL decimal literal."""
    return f"{exact(number):f}BD"


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def file_table_sql(path: str, file_format: str = "parquet") -> str:
    """Return a table identifier for a file or directory, which Spark re-resolves on every query."""
    return f"{file_format}.`{path.replace('`', '``')}`"
