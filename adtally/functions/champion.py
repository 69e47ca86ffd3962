"""ROAS and spend thresholds that qualify an ad as a monthly champion."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.literals import Number, decimal_literal


def roas_exceeds(limit: Number) -> str:
    """Return a SQL predicate for ``purchase_value / spend > limit``, cross-multiplied to keep it exact."""
    threshold_sql = f"spend * {decimal_literal(limit)}"
    return f"(spend > 0 AND purchase_value > {threshold_sql} OR spend < 0 AND purchase_value < {threshold_sql})"


def spend_exceeds(limit: Number) -> str:
    """Return a SQL predicate for ``spend > limit``."""
    return f"(spend > {decimal_literal(limit)})"


@dataclass(frozen=True)
class ChampionRule:
    """Thresholds that a champion ad's unrounded ROAS and spend must both strictly exceed."""

    min_roas: Number = Decimal("5.5")
    min_spend: Number = Decimal("1000")

    @property
    def sql(self) -> str:
        """The SQL predicate on aggregated ``spend`` and ``purchase_value``. Null inputs evaluate to false."""
        return f"coalesce({spend_exceeds(self.min_spend)} AND {roas_exceeds(self.min_roas)}, false)"

    def passes(self) -> Column:
        """Return the predicate as a boolean column."""
        return F.expr(self.sql)


DEFAULT_CHAMPION_RULE = ChampionRule()
