"""Validate rows against a table's not-null and unique constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when a write is rejected. ``violations`` maps each table constraint to its violating row count."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        details = ", ".join(
            f"{rule} in {row_count} rows"
            for rule, row_count in violations.items()
            if row_count
        )
        super().__init__(f"{table} refuses the write: {details}")
        self.violations = violations


def check_constraints(
    table: str,
    df: DataFrame,
    existing_df: DataFrame,
    required_columns: Sequence[str],
    unique_keys: Mapping[str, Sequence[str]],
) -> None:
    """Raise :class:`ConstraintViolation` if any row in ``df`` violates a constraint.

    A row violates ``null_<column>`` if that required column is null. It violates ``repeated_<name>`` if another row
    in ``df`` or ``existing_df`` has the same values in the columns ``unique_keys[name]``. Nulls never match.
    """

    def count_duplicates(name: str, columns: Sequence[str]) -> DataFrame:
        all_keys = (
            df.selectExpr(*columns, "1 AS new")
            .union(existing_df.selectExpr(*columns, "0"))
            .dropna()
        )
        key_counts = all_keys.groupBy(*columns).agg(
            F.expr("sum(new) AS new"), F.expr("count(*) AS total")
        )
        return key_counts.where("total > 1").selectExpr(
            f"'repeated_{name}' AS rule", "new"
        )

    null_checks = ", ".join(
        f"if({column} IS NULL, 'null_{column}', NULL)" for column in required_columns
    )
    null_violations = df.selectExpr(
        f"explode(array_compact(cast(array({null_checks}) AS array<string>))) AS rule",
        "1L AS new",
    )
    all_violations = reduce(
        DataFrame.union,
        (count_duplicates(name, columns) for name, columns in unique_keys.items()),
        null_violations,
    )
    violation_counts = dict(all_violations.groupBy("rule").sum("new").collect())
    if any(violation_counts.values()):
        rules = [
            *(f"null_{column}" for column in required_columns),
            *(f"repeated_{name}" for name in unique_keys),
        ]
        raise ConstraintViolation(
            table, {rule: violation_counts.get(rule, 0) for rule in rules}
        )
