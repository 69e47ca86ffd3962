"""Tests for landing, reading and flattening response pages. The malformed bodies are synthetic."""

import json
import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from adtally.analysis.deliveries import check_page_completeness
from adtally.functions.dates import DateWindow
from adtally.operators.pages import flatten, get_unreadable_pages
from adtally.operators.reports import AD_REPORT
from adtally.schemas import PAGE_SCHEMA
from adtally.sinks.quarantine import Quarantine
from adtally.sources.landing import Landing
from tests.rough_tables import UNREADABLE_BODIES
from tests.support import assert_same_rows, make_df, page, values


def make_pages_df(spark, *bodies):
    return make_df(
        spark,
        PAGE_SCHEMA,
        [page(body=body, run_id=run_id) for run_id, body in enumerate(bodies)],
    )


def test_only_strict_json_is_readable(spark):
    bodies = [
        *UNREADABLE_BODIES,
        '{"data":[{},]}',
        '{"data":[{"spend":NaN}]}',
        "{data:[{}]}",
        '{"data":[{}]}]}',
    ]
    pages_df = make_pages_df(spark, *bodies)
    assert get_unreadable_pages(pages_df).count() == len(bodies)
    assert flatten(pages_df, AD_REPORT).isEmpty()
    flattened_df = flatten(pages_df, AD_REPORT, keep_unreadable=True)
    assert values(flattened_df, "run_id", "pos", "body") == [
        (run_id, None, body) for run_id, body in enumerate(bodies)
    ]


def test_fuzzed_bodies_parse_consistently_with_python_json(spark):
    row = {
        "ad_id": "A\né",
        "clicks": 10,
        "actions": [{"value": "1"}, None],
        "outbound_clicks_ctr": [{"value": "2"}],
    }
    valid_body = page(row, {"ad_id": "B", "more": {"x": [True]}})["body"]
    rng = random.Random(7)
    bodies = [valid_body[:end] for end in range(len(valid_body))]
    for _ in range(3000):
        offset = rng.randrange(len(valid_body))
        replacement = rng.choice(["", *'{}[]",:\\0 \t'])
        bodies.append(
            valid_body[:offset]
            + replacement
            + valid_body[offset + rng.choice([0, 1, 1, 9]) :]
        )

    def parse_ad_ids(body):
        try:
            data = json.loads(body)["data"]
        except (ValueError, KeyError):
            return None
        return [
            element.get("ad_id") if isinstance(element, dict) else None
            for element in data
        ]

    expected = dict(enumerate(map(parse_ad_ids, bodies)))
    pages_df = make_pages_df(spark, *bodies)
    assert values(get_unreadable_pages(pages_df), "run_id") == [
        run_id for run_id, ids in expected.items() if ids is None
    ]
    assert values(flatten(pages_df, AD_REPORT), "run_id", "pos", "ad_id") == [
        (run_id, pos, ad_id if ad_id is None else str(ad_id))
        for run_id, ids in expected.items()
        for pos, ad_id in enumerate(ids or [])
    ]


def test_empty_page_is_readable_and_yields_no_rows(spark):
    pages_df = make_pages_df(spark, '{"data":[]}')
    assert get_unreadable_pages(pages_df).isEmpty()
    assert flatten(pages_df, AD_REPORT, keep_unreadable=True).isEmpty()


def test_malformed_elements_keep_position_without_affecting_other_elements(spark):
    elements = [
        {"ad_id": 7, "actions": "x"},
        None,
        json.dumps({"ad_id": "in text"}),
        {"ad_id": " é ", "actions": []},
    ]
    flattened_df = flatten(make_df(spark, PAGE_SCHEMA, [page(*elements)]), AD_REPORT)
    assert values(flattened_df, "pos", "ad_id", "actions") == [
        (0, "7", None),
        (1, None, None),
        (2, None, None),
        (3, " é ", []),
    ]


def test_page_with_duplicate_json_keys_is_not_dropped(spark):
    duplicate_key_json = '{"ad_id":"A","ad_id":"A"}'
    pages_df = make_pages_df(
        spark,
        f'{{"data":[{duplicate_key_json}]}}',
        f'{{"data":[{duplicate_key_json},5]}}',
    )
    assert values(flatten(pages_df, AD_REPORT), "run_id", "pos", "ad_id") == [
        (0, 0, "A"),
        (1, 0, "A"),
        (1, 1, None),
    ]


def test_run_is_complete_only_when_has_next_is_json_false(spark):
    flags = ("false", '"false"', "0", "null", "true")
    pages_df = make_pages_df(
        spark, *(f'{{"data":[],"has_next":{flag}}}' for flag in flags)
    )
    assert values(check_page_completeness(pages_df).where("complete"), "run_id") == [0]


def test_pages_round_trip_through_landing_directory(spark, tmp_path):
    bodies = [None, "", 'line\nbreak   "é" 🔥 \\', "\x00"]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [page(body=body, fetched_at="2025-03-09T10:30:00.000001") for body in bodies],
    )
    landing = Landing(spark, tmp_path)
    assert landing.pages(AD_REPORT).isEmpty()
    landing.land(AD_REPORT, pages_df)
    assert_same_rows(landing.pages(AD_REPORT).collect(), pages_df.collect())


def test_scan_filters_by_account_and_dates_and_quarantines_unreadable_pages(
    spark, tmp_path
):
    daily_rows = [{"date_start": f"2025-01-0{day}"} for day in range(1, 5)]
    pages = [
        page(*daily_rows),
        page(*daily_rows),
        page(*daily_rows, run_id=2, request_account_id="other"),
        page(body="{", page=2),
    ]
    landing = Landing(spark, tmp_path / "landing")
    quarantine = Quarantine(spark, tmp_path / "quarantine")
    landing.land(AD_REPORT, make_df(spark, PAGE_SCHEMA, pages))

    scanned_df = landing.scan(
        AD_REPORT, quarantine, "act", DateWindow(date(2025, 1, 2), date(2025, 1, 3))
    )
    assert values(scanned_df, "run_id", "pos") == [(1, 1), (1, 2)]
    assert values(quarantine.pages(AD_REPORT), "page", "body") == [(2, "{")]


def test_date_window_prunes_only_pages_entirely_out_of_range(spark, tmp_path):
    days_per_page = [
        ["01-07"],
        ["01-10"],
        ["01-01"],
        ["01-08"],
        ["01-09", "03-01"],
        ["01-01", "03-01"],
        ["01-01", "soon"],
        [],
    ]
    pages = [
        page(*({"date_start": f"2025-{day}"} for day in days), run_id=run_id)
        for run_id, days in enumerate(days_per_page)
    ]
    landing = Landing(spark, tmp_path)
    landing.land(AD_REPORT, make_df(spark, PAGE_SCHEMA, pages))
    (tmp_path / "ad" / "by-hand").write_text(
        json.dumps(page(run_id=8, fetched_at="2020-01-01T00:00:00Z"))
    )
    (tmp_path / "ad" / "week=2024-12-30" / "unread.json").write_text(
        "made up to fail if it were opened"
    )
    window = DateWindow(date(2025, 1, 8), date(2025, 1, 9))
    assert values(landing.pages(AD_REPORT, window=window), "run_id") == [
        3,
        4,
        5,
        6,
        7,
        8,
    ]


@pytest.mark.parametrize(
    "neighbours", ["", ",5", ',{"a":1,"a":2}', ',{"a":1,"a":2,"actions":{}},"x"']
)
def test_preserves_numeric_literals_and_malformed_entry_positions_regardless_of_other_elements(
    spark, neighbours
):
    elements = [
        '{"spend":12345678.50,"clicks":0.0005,"impressions":100.0}',
        '{"spend":1.50,"clicks":-0,"impressions":1E3}',
        json.dumps('{"spend":"ghost"}'),
        '{"actions":[5,{"action_type":"purchase","value":3}]}',
    ]
    flattened_df = flatten(
        make_pages_df(
            spark, *(f'{{"data":[{element}{neighbours}]}}' for element in elements)
        ),
        AD_REPORT,
    )
    assert values(
        flattened_df.where("pos = 0"),
        "run_id",
        "spend",
        "clicks",
        "impressions",
        "actions.value",
    ) == [
        (0, "12345678.50", "0.0005", "100.0", None),
        (1, "1.50", "-0", "1E3", None),
        (2, None, None, None, None),
        (3, None, None, None, [None, "3"]),
    ]


def test_elements_parse_identically_in_single_and_multi_element_pages(spark):
    rng = random.Random(3)
    array_columns = ("actions", "outbound_clicks_ctr")
    strings = [
        "",
        "a",
        ": 1.5,",
        '{"value":"x"}',
        '[{"value":"x"}]',
        "\x01n1",
        'q"\\',
        '"\x01s',
        "é",
        " [",
    ]
    leaf_values = [
        *((json.dumps(text, ensure_ascii=False), text) for text in strings),
        ("null", None),
    ]
    leaf_values += [
        (token, token)
        for token in ("7", "-0", "1.50", "2e-7", "1" * 45, "true", "{}", "[]")
    ]

    def generate_value(depth=0):
        """Return random JSON text and its expected value when parsed into a string column."""
        if depth > 1 or rng.random() < 0.85:
            return rng.choice(leaf_values)
        nested = rng.choice(['{{"z":{},"a":{}}}', "[{},{}]"]).format(
            generate_value(depth + 1)[0], generate_value(depth + 1)[0]
        )
        return nested, nested

    def generate_entry():
        text, parsed = generate_value()
        return (
            (f'{{"value": {text}}}', (None, parsed))
            if rng.random() < 0.8
            else (json.dumps(text), None)
        )

    def generate_array():
        entries = [generate_entry() for _ in range(rng.randrange(3))]
        text = f"[{' , '.join(text for text, _ in entries)}]"
        return rng.choice(
            [(text, [parsed for _, parsed in entries])] * 6
            + [(json.dumps(text), None), ("{}", None)]
        )

    def generate_element():
        fields = {
            "spend": generate_value(),
            **{name: generate_array() for name in array_columns},
        }
        text = ",".join(f'"{name}":{text}' for name, (text, _) in fields.items())
        return f'{{"spend":"first",{text}}}', [parsed for _, parsed in fields.values()]

    texts, expected = zip(*(generate_element() for _ in range(1500)))
    for bodies in (texts, [",".join(texts)]):
        flattened_df = flatten(
            make_pages_df(spark, *(f'{{"data":[{body}]}}' for body in bodies)),
            AD_REPORT,
        )
        assert_same_rows(
            flattened_df.select("spend", *array_columns).collect(), expected
        )


def test_reading_corrupt_landing_file_fails_fast(spark, tmp_path):
    (tmp_path / "ad").mkdir()
    (tmp_path / "ad" / "cut-off.json").write_text('{"run_id": 1, "body": "{')
    with pytest.raises(Py4JJavaError, match="FAILFAST"):
        Landing(spark, tmp_path).pages(AD_REPORT).collect()
