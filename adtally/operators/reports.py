"""Definitions, validation and type casting for the two raw reports. Nothing here triggers a shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from adtally.functions.parsing import (
    RAW_DECIMAL,
    action_value,
    parse_date,
    parse_number,
    is_decimal,
    is_integer,
)
from adtally.functions.sums import to_money
from adtally.operators.pinning import add_pushdown_barrier
from adtally.schemas import (
    ENVELOPE_SCHEMA,
    IDENTITY_COLUMNS,
    RATE_TYPE,
    RAW_ACCOUNT_SCHEMA,
    RAW_AD_SCHEMA,
    THRUPLAYS_COLUMN,
    VIDEO_VIEWS_COLUMN,
    Schema,
)

# Maps each reported amount column (six decimal places) to the column that holds it rounded to cents.
# Daily ratios are computed from the reported amounts.
REPORTED_AMOUNTS = {"reported_spend": "spend", "reported_value": "purchase_value"}


@dataclass(frozen=True)
class ReportField:
    """A typed report column, defined by SQL expressions over the raw columns.

    ``fault`` is true when the raw column ``source`` fails validation. ``lookup`` is evaluated once
    up front, and both ``value`` and ``fault`` can read its result from the column ``<name>_text``.
    """

    name: str
    value: str
    source: str | None = None
    fault: str | None = None
    lookup: str | None = None


def _date_field(name: str) -> ReportField:
    return ReportField(
        name, f"try_cast({name} AS date)", name, f"{parse_date(name)} IS NULL"
    )


def _count_field(name: str) -> ReportField:
    return ReportField(
        name,
        parse_number(name, "bigint"),
        name,
        f"{name} != '' AND NOT {is_integer(name)}",
    )


def _decimal_field(name: str, data_type: str, source: str) -> ReportField:
    value = f"try_cast({parse_number(source)} AS {data_type})"
    return ReportField(
        name, value, source, f"{source} != '' AND NOT {is_decimal(source)}"
    )


def _action_field(
    name: str, data_type: str, source: str, action_type: str
) -> ReportField:
    """Define a field read from an action list. Casting to ``bigint`` truncates a fractional count toward zero."""
    text_column = f"{name}_text"
    value = f"try_cast({parse_number(text_column)} AS {data_type})"
    return ReportField(
        name,
        value,
        source,
        f"NOT {is_decimal(text_column)}",
        action_value(source, f"'{action_type}'"),
    )


def _first_entry_field(name: str, data_type: str, source: str) -> ReportField:
    """Define a field read from a list's first entry of any action type: 0 if its value is null, null without entries."""
    text_column = f"{name}_text"
    value = f"try_cast(try_cast({text_column} AS {RAW_DECIMAL}) AS {data_type})"
    lookup = f"CASE WHEN size({source}) > 0 THEN nvl(get({source}, 0).value, '0') END"
    return ReportField(name, value, source, f"NOT {is_decimal(text_column)}", lookup)


def _with_rounded_amounts(typed_df: DataFrame) -> DataFrame:
    """Add a column rounded to cents for each :data:`REPORTED_AMOUNTS` column present."""
    return typed_df.withColumns(
        {
            name: to_money(source)
            for source, name in REPORTED_AMOUNTS.items()
            if source in typed_df.columns
        }
    )


@dataclass(frozen=True)
class Report:
    """The raw schema and typed fields of one of the platform's daily reports."""

    name: str
    raw: Schema
    fields: tuple[ReportField, ...]

    def valid_rows(self, raw_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Return the valid rows with typed columns, plus any ``extra_exprs`` over the raw columns."""
        return _with_rounded_amounts(
            self._checked(raw_df)
            .where("bad_fields = ''")
            .selectExpr(*self._typed(), *extra_exprs)
        )

    def invalid_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return the invalid rows with all raw columns, listing the failing columns in ``bad_fields``."""
        return (
            self._checked(raw_df)
            .where("bad_fields != ''")
            .selectExpr(*raw_df.columns, "bad_fields")
        )

    def screen(self, raw_df: DataFrame) -> DataFrame:
        """Validate and cast all rows in a single pass, for input that is expensive to read twice.

        Every row has the typed fields and ``is_valid``. For an invalid row, ``rejected`` holds the output of
        :meth:`invalid_rows`. Split the result with :func:`get_valid_rows` and :func:`rejected`.
        """
        rejected_struct = f"struct({', '.join(raw_df.columns)}, bad_fields)"
        return self._checked(raw_df).selectExpr(
            *self._typed(),
            "bad_fields = '' AS is_valid",
            f"if(bad_fields = '', NULL, {rejected_struct}) AS rejected",
        )

    def _typed(self) -> list[str]:
        return [
            *ENVELOPE_SCHEMA,
            "pos",
            *(f"{field.value} AS {field.name}" for field in self.fields),
        ]

    def _checked(self, raw_df: DataFrame) -> DataFrame:
        """Add the lookup columns and ``bad_fields``. A row with a null ``pos`` represents an unreadable page."""
        lookups = (
            f"{field.lookup} AS {field.name}_text"
            for field in self.fields
            if field.lookup
        )
        column_checks = []
        for column in self.raw:
            if error_conditions := [
                f"({field.fault})" for field in self.fields if field.source == column
            ]:
                column_checks.append(
                    f"CASE WHEN {' OR '.join(error_conditions)} THEN '{column}' END"
                )
        bad_fields = f"if(pos IS NULL, 'body', concat_ws(',', {', '.join(column_checks)})) AS bad_fields"
        return add_pushdown_barrier(
            raw_df.selectExpr("*", *lookups).selectExpr("*", bad_fields), "bad_fields"
        )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows from the output of :meth:`Report.screen`."""
    return _with_rounded_amounts(
        validated_df.where("is_valid").drop("is_valid", "rejected")
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows from the output of :meth:`Report.screen`, with their raw columns and ``bad_fields``."""
    return validated_df.where("NOT is_valid").select("rejected.*")


AD_REPORT = Report(
    name="ad",
    raw=RAW_AD_SCHEMA,
    fields=(
        ReportField("ad_id", "ad_id", "ad_id", "ad_id IS NULL"),
        *(ReportField(name, name) for name in IDENTITY_COLUMNS if name != "ad_id"),
        _date_field("date_start"),
        _date_field("date_stop"),
        # Keep the advertiser's local date: converting the timestamp to UTC could shift the day.
        ReportField("ad_created_time", parse_date("substring(created_time, 1, 10)")),
        _count_field("impressions"),
        _decimal_field("reported_spend", RAW_DECIMAL, "spend"),
        _count_field("clicks"),
        _action_field("purchases", "bigint", "actions", "purchase"),
        _action_field("reported_value", RAW_DECIMAL, "action_values", "purchase"),
        _action_field(THRUPLAYS_COLUMN, "bigint", THRUPLAYS_COLUMN, "video_view"),
        _action_field(VIDEO_VIEWS_COLUMN, "bigint", "actions", "video_view"),
        _first_entry_field("outbound_ctr", RATE_TYPE, "outbound_clicks_ctr"),
    ),
)

ACCOUNT_REPORT = Report(
    name="account",
    raw=RAW_ACCOUNT_SCHEMA,
    fields=(
        ReportField("account_id", "coalesce(account_id, request_account_id)"),
        _date_field("date_start"),
        _date_field("date_stop"),
        _decimal_field("frequency", RATE_TYPE, "frequency"),
        _count_field("impressions"),
        _count_field("reach"),
    ),
)

REPORTS = (AD_REPORT, ACCOUNT_REPORT)
