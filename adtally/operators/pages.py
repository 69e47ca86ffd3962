"""Flatten JSON response pages into raw report rows.

A page is readable if its ``body`` is exactly one valid JSON object whose ``data`` field is an array.
Parsing a readable page never fails, and each value follows the same rules regardless of the other values:
a type mismatch where an object or array is expected yields null, strings are decoded, other values become compact
JSON text with their original number formatting, and the last occurrence of a duplicate key is used.

Regular pages take a fast path with a single parse. Spark's parser fails on pages with unexpected value types and
reformats decimals, so those pages fall back to level-by-level parsing, with numbers encoded as marked strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.parsing import parse_date
from adtally.operators.reports import Report
from adtally.schemas import (
    ACTION_LIST_TYPE,
    ENVELOPE_SCHEMA,
    PAGE_SCHEMA,
    PAGE_KEY,
    Schema,
    to_ddl,
)

STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw'"
ACTION_SCHEMA: Schema = {"action_type": "string", "value": "string"}

# The platform often sends a plain string instead of this list, which must not trigger the fallback parser.
LOOSELY_TYPED_FIELD = "outbound_clicks_ctr"

# The field usually holds one simple entry, which can be extracted by splitting on quotes.
SIMPLE_ENTRY_PATTERN = r'\A\[\{"action_type":"\w*+","value":"[\d.]*+"\}\]\z'

STRING_CONTENT_PATTERN = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'

# The fast path is safe if no decimal, exponent or negative zero appears outside string literals, and there are
# no Unicode-escaped ASCII characters and no strings that look like an object or the loosely typed list.
ONLY_INTEGERS_PATTERN = rf'\A(?:(?>[^".eE-]*)(?:"{STRING_CONTENT_PATTERN}"|(?<=[us])e|-(?!0)))*+(?>[^".eE-]*)\z'
ESCAPED_ASCII_PATTERN = r"\\u00(?:01|[2-7])"
STRINGIFIED_LIST_PATTERN = rf'"{LOOSELY_TYPED_FIELD}"\s*+:\s*+"\['

# Each pattern resumes at its previous match and skips whole strings to reach the next token to mark. A marker is
# U+0001 plus a letter: "s" before a string that could be mistaken for JSON or a marker, "n" before a number.
NEXT_AMBIGUOUS_STRING_PATTERN = rf'\G((?:[^"]++|"(?![\[{{]|\\u00){STRING_CONTENT_PATTERN}"|"{STRING_CONTENT_PATTERN}"\s*+:)*+)"({STRING_CONTENT_PATTERN}")'
NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{STRING_CONTENT_PATTERN}")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}}])'


def _parse_body_sql(body: str, element_type: str) -> str:
    """Build SQL that parses a body's ``data`` and ``has_next``, yielding null on any parse error.

    The body is wrapped in an outer document because Spark would ignore anything after the first JSON value.
    The lambda ensures it is parsed only once.
    """
    wrapped_body = f"""concat('{{"bodies":[', {body}, '],"closed":true}}')"""
    wrapper_schema = f"bodies array<struct<data array<{element_type}>, has_next variant>>, closed boolean, flaw string"
    is_valid = "doc -> doc.flaw IS NULL AND doc.closed AND size(doc.bodies) = 1"
    return f"get(get(filter(array(from_json({wrapped_body}, '{wrapper_schema}', map({STRICT_JSON_OPTIONS}))), {is_valid}), 0).bodies, 0)"


def _add_markers_sql(body: str) -> str:
    """Build SQL that adds markers to a body's numbers and ambiguous strings without affecting JSON validity."""
    with_string_markers = rf"""regexp_replace({body}, r'{NEXT_AMBIGUOUS_STRING_PATTERN}', r'$1"\\u0001s$2')"""
    return rf"""regexp_replace({with_string_markers}, r'{NEXT_NUMBER_PATTERN}', r'$1"\\u0001n$2"')"""


def _strip_markers_sql(marked: str) -> str:
    """Build SQL that strips the markers from a value, including inside nested JSON."""
    unmarked_json = rf"""regexp_replace({marked}, r'(?<!\\)(?:"\\u0001n([^"]*)"|(")\\u0001s)', '$1$2')"""
    return f"""CASE WHEN startswith({marked}, char(1)) THEN substring({marked}, 3)
        WHEN left({marked}, 1) IN ('[', '{{') THEN {unmarked_json} ELSE {marked} END"""


def _parse_objects_sql(json_strings: str, schema: Schema) -> str:
    """Build SQL that parses an array of marked JSON strings into structs. The loosely typed field stays a marked string."""

    def field_sql(name: str) -> str:
        if name == LOOSELY_TYPED_FIELD:
            return f"item.{name}"
        return (
            _parse_action_list_sql(f"item.{name}")
            if schema[name] == ACTION_LIST_TYPE
            else _strip_markers_sql(f"item.{name}")
        )

    string_ddl = to_ddl(dict.fromkeys(schema, "string"))
    objects = f"transform({json_strings}, text -> if(startswith(text, '{{'), from_json(text, '{string_ddl}'), NULL))"
    fields = ", ".join(f"{field_sql(name)} AS {name}" for name in schema)
    return f"transform({objects}, item -> if(item IS NULL, NULL, struct({fields})))"


def _parse_action_list_sql(marked: str) -> str:
    return _parse_objects_sql(
        f"if(startswith({marked}, '['), from_json({marked}, 'array<string>'), NULL)",
        ACTION_SCHEMA,
    )


def _parse_loose_list_sql(marked: str) -> str:
    entry = f"""struct(split_part({marked}, '"', 4) AS action_type, split_part({marked}, '"', 8) AS value)"""
    return f"if({marked} RLIKE r'{SIMPLE_ENTRY_PATTERN}', array({entry}), {_parse_action_list_sql(marked)})"


def _parse_page_data(report: Report) -> Column:
    """Parse the page's ``data`` into structs, or null if unreadable. The loosely typed field stays a marked string."""
    row_schema = {
        name: "string" if name == LOOSELY_TYPED_FIELD else data_type
        for name, data_type in report.raw.items()
    }
    is_ambiguous = f"""body RLIKE r'{ESCAPED_ASCII_PATTERN}' OR contains(body, '"{{') OR body RLIKE r'{STRINGIFIED_LIST_PATTERN}'"""
    can_use_fast_path = (
        f"body RLIKE r'{ONLY_INTEGERS_PATTERN}' AND NOT ({is_ambiguous})"
    )
    fast_path_sql = _parse_body_sql(
        f"if({can_use_fast_path}, body, NULL)", f"struct<{to_ddl(row_schema)}>"
    )
    fallback_sql = _parse_objects_sql(
        f"{_parse_body_sql(_add_markers_sql('body'), 'string')}.data", report.raw
    )
    return F.expr(f"coalesce({fast_path_sql}.data, {fallback_sql})")


def deduplicate_pages(pages: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Remove exact duplicates of the pages identified by ``duplicate_keys``.

    As long as Spark can broadcast those keys, no other pages are shuffled.
    """
    duplicates = pages.join(duplicate_keys, list(PAGE_KEY), "left_semi")
    return pages.join(duplicate_keys, list(PAGE_KEY), "left_anti").union(
        duplicates.distinct()
    )


def with_page_metadata(pages: DataFrame) -> DataFrame:
    """Add ``row_count`` (null for an unreadable page) and ``is_last`` (whether ``has_next`` is false)."""
    return pages.withColumn(
        "outline", F.expr(_parse_body_sql("body", "string"))
    ).selectExpr(
        *pages.columns,
        "array_size(outline.data) AS row_count",
        "to_json(outline.has_next) <=> 'false' AS is_last",
    )


def with_day_range(pages: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``last_day`` of the page's rows. Both are null unless every row has a valid start date."""
    start_dates = f"transform({_parse_body_sql('body', 'struct<date_start string>')}.data, row -> {parse_date('row.date_start')})"
    # Nulls sort first. Exploding a single-element array avoids re-parsing the body for each reference.
    return pages.selectExpr(
        "*", f"explode(array(sort_array({start_dates}))) AS days"
    ).selectExpr(
        "get(days, 0) AS first_day",
        "nvl2(get(days, 0), array_max(days), NULL) AS last_day",
        *pages.columns,
    )


def get_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages whose body is null, empty, truncated or an error response."""
    return pages.where(f"{_parse_body_sql('body', 'string')}.data IS NULL").select(
        *PAGE_SCHEMA
    )


def flatten(
    pages: DataFrame, report: Report, keep_unreadable: bool = False
) -> DataFrame:
    """Explode each readable page into one raw row per element, with its index in the page as ``pos``.

    With ``keep_unreadable``, each unreadable page yields one row with a null ``pos`` and its ``body``, which
    validation then rejects. This lets a load parse every page only once.
    """
    deferred_exprs = {
        LOOSELY_TYPED_FIELD: _parse_loose_list_sql(f"element.{LOOSELY_TYPED_FIELD}")
    }
    columns = [
        f"{deferred_exprs.get(name, f'element.{name}')} AS {name}"
        for name in report.raw
    ]
    exploded_df = (
        pages.withColumn("data", _parse_page_data(report))
        .selectExpr(
            *ENVELOPE_SCHEMA,
            "data",
            "data IS NULL AS unreadable",
            "if(data IS NULL, body, NULL) AS body",
        )
        .selectExpr(
            *ENVELOPE_SCHEMA,
            "unreadable",
            "body",
            "posexplode_outer(data) AS (pos, element)",
        )
    )
    if keep_unreadable:
        return exploded_df.where("pos IS NOT NULL OR unreadable").selectExpr(
            *ENVELOPE_SCHEMA, "pos", *columns, "body"
        )
    return exploded_df.where("pos IS NOT NULL").selectExpr(
        *ENVELOPE_SCHEMA, "pos", *columns
    )
