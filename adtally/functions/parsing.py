"""SQL fragments that validate and cast the string fields of a raw report.

They are strings rather than ``Column`` objects so that report layouts can be declared as constants,
without a Spark session. Spark's casts are more lenient than the report format (they accept
``1e3`` or ``2025-1-5``), so validation and casting are separate steps.
"""

INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,12} *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]{1,12}(\.[0-9]+)? *\z"
DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"

# Twelve integer digits, one more for a rounding carry, and the six decimal places used to compute ratios.
RAW_DECIMAL = "decimal(19,6)"


def is_integer(expr: str) -> str:
    """Return a SQL predicate matching an optional sign and up to twelve digits. Nulls propagate."""
    return f"({expr} RLIKE r'{INTEGER_PATTERN}')"


def is_decimal(expr: str) -> str:
    """Return a SQL predicate matching an integer with an optional fraction of any length. Nulls propagate."""
    return f"({expr} RLIKE r'{DECIMAL_PATTERN}')"


def parse_date(expr: str) -> str:
    """Return SQL that parses a YYYY-MM-DD date. Other formats and invalid dates become null."""
    return f"CASE WHEN {expr} RLIKE r'{DATE_PATTERN}' THEN try_cast({expr} AS date) END"


def parse_number(expr: str, data_type: str = RAW_DECIMAL) -> str:
    """Return SQL that casts a validated string to a number, defaulting to 0 for missing values."""
    return f"coalesce(try_cast(nullif({expr}, '') AS {data_type}), 0)"


def parse_decimal_or_zero(expr: str) -> str:
    """Return SQL that casts an unvalidated string to a decimal, defaulting to 0 for malformed values."""
    return f"CASE WHEN {is_decimal(expr)} THEN cast({expr} AS {RAW_DECIMAL}) ELSE 0 END"


def action_value(actions: str, action_type: str) -> str:
    """Return SQL for the value of the first action whose type equals the expression ``action_type``.

    The array can contain duplicate types, so it cannot be converted to a map. A positional lookup also
    supports code generation, which a ``filter`` lambda does not.
    """
    return f"get({actions}, int(array_position({actions}.action_type, {action_type})) - 1).value"
