"""Performance ratios. Operands are column names or SQL expressions.

``roas`` is revenue per unit of spend and ``cpa`` is spend per purchase. ``cvr`` is, despite its name,
the click-through rate. Daily rows and monthly rollups define the three video ratios differently, and
dashboards rely on both definitions; see :data:`VIDEO_BASES`.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schemas import (
    DAILY_RATIOS_SCHEMA,
    MONEY_TYPE,
    RATE_TYPE,
    THRUPLAYS_COLUMN,
    VIDEO_VIEWS_COLUMN,
)

# The (hook, hold) count columns used by each definition of the video ratios.
VIDEO_BASES = {
    "daily": (VIDEO_VIEWS_COLUMN, THRUPLAYS_COLUMN),
    "monthly": (THRUPLAYS_COLUMN, VIDEO_VIEWS_COLUMN),
}

DECIMAL_SCALES = {MONEY_TYPE: 2, RATE_TYPE: 4}
QUOTIENT_SCALE = 6

# Conservative upper bound on the relative error of double-precision division.
DOUBLE_ERROR_BOUND = 1e-14


def _scaled_quotient_sql(dividend: str, divisor: str, scale: int) -> str:
    """Return SQL for the exact quotient times ``10**scale``, rounded half away from zero (``scale`` <= 6).

    Uses doubles whenever floating-point error cannot affect the result, which is nearly always and is
    several times faster. Otherwise falls back to decimals: Spark rounds maximum-precision decimal
    division to six places, and scaling the divisor shifts that single rounding step to the requested
    scale. Rounding twice could be off by one in the last place.
    """
    estimate_sql = f"try_divide(double({dividend}), double({divisor}))"
    low, high = (
        f"rint({estimate_sql} * {10**scale * (1 + error)!r}D)"
        for error in (-DOUBLE_ERROR_BOUND, DOUBLE_ERROR_BOUND)
    )
    scaled_divisor = (
        f"cast({divisor} AS decimal(38,6)) * {10 ** (QUOTIENT_SCALE - scale)}"
    )
    exact_sql = f"try_divide(cast({dividend} AS decimal(38,6)), {scaled_divisor}) * {10**QUOTIENT_SCALE}"
    return f"if({low} != {high}, try_cast({exact_sql} AS decimal(30,0)), bigint({low}))"


@dataclass(frozen=True)
class Ratio:
    """A ratio of two measures, optionally as a percentage. Evaluates to null if the divisor is null or zero."""

    dividend: str
    divisor: str
    in_percent: bool = False

    @property
    def sql(self) -> str:
        """The SQL expression for the unrounded ratio as a double."""
        factor = "100 * " if self.in_percent else ""
        return f"try_divide({factor}double({self.dividend}), double({self.divisor}))"

    def rounded(self, data_type: str, first_to: int | None = None) -> Column:
        """Return the exact ratio rounded to the decimal type ``data_type``, or null on overflow.

        If ``first_to`` is set, the quotient is first rounded to that many decimal places, before any
        conversion to a percentage.
        """
        percent_shift = 2 if self.in_percent else 0
        scale = first_to or DECIMAL_SCALES[data_type] + percent_shift
        scaled_quotient = _scaled_quotient_sql(self.dividend, self.divisor, scale)
        return F.expr(
            f"try_cast({scaled_quotient} * 1E{percent_shift - scale}BD AS {data_type})"
        )


def ratio(dividend: str, divisor: str) -> Column:
    """Return the unrounded ratio, or null if the divisor is null or zero. Negative divisors are allowed."""
    return F.expr(Ratio(dividend, divisor).sql)


def percent(dividend: str, divisor: str) -> Column:
    """Return :func:`ratio` as a percentage."""
    return F.expr(Ratio(dividend, divisor, in_percent=True).sql)


def performance_ratios(video_basis: str = "monthly") -> dict[str, Ratio]:
    """Return the six performance ratio definitions for a ``video_basis`` from :data:`VIDEO_BASES`."""
    hook_col, hold_col = VIDEO_BASES[video_basis]
    return {
        "cvr": Ratio("clicks", "impressions", in_percent=True),
        "cpa": Ratio("spend", "purchases"),
        "roas": Ratio("purchase_value", "spend"),
        "hook_rate": Ratio(hook_col, "impressions", in_percent=True),
        "hold_rate": Ratio(hold_col, "impressions", in_percent=True),
        "cost_per_hook": Ratio("spend", hook_col),
    }


# Video ratios that have the same definition at every grain.
ENGAGEMENT_RATIOS = {
    "view_rate": Ratio(VIDEO_VIEWS_COLUMN, "impressions", in_percent=True),
    "thruplay_rate": Ratio(THRUPLAYS_COLUMN, "impressions", in_percent=True),
    "completion_rate": Ratio(THRUPLAYS_COLUMN, VIDEO_VIEWS_COLUMN, in_percent=True),
}


def named_ratios(*names: str, video_basis: str = "monthly") -> list[Column]:
    """Return the requested performance or engagement ratios as unrounded columns, aliased by name."""
    ratios_by_name = {**performance_ratios(video_basis), **ENGAGEMENT_RATIOS}
    return [F.expr(f"{ratios_by_name[name].sql} AS {name}") for name in names]


def daily_ratios() -> dict[str, Column]:
    """Return the six ratio columns as stored in daily records.

    A daily ratio is null unless its divisor is positive. The quotient is rounded to six decimal places
    and then to the column's scale, except for ``cost_per_hook``, which is rounded directly to cents.
    """
    return {
        name: replace(
            formula, divisor=f"if({formula.divisor} > 0, {formula.divisor}, NULL)"
        ).rounded(
            DAILY_RATIOS_SCHEMA[name],
            first_to=None if name == "cost_per_hook" else QUOTIENT_SCALE,
        )
        for name, formula in performance_ratios("daily").items()
    }


def _scaled_remainder_sql(dividend: str) -> str:
    return f"cast(({dividend}) % spend AS {MONEY_TYPE}) * {10**18}BD"


# Sort keys for exact ROAS ordering, which doubles cannot guarantee: the integer part and the first 36
# decimal places, by long division. Distinct quotients of 18-digit amounts always differ at that precision.
EXACT_ROAS_SORT_KEYS = (
    "purchase_value div spend",
    f"({_scaled_remainder_sql('purchase_value')}) div spend",
    f"({_scaled_remainder_sql(_scaled_remainder_sql('purchase_value'))}) div spend",
)
