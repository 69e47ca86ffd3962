"""Offline tests for the platform client and database publisher, using a dummy token and mock responses."""

import io
import json
import sqlite3
import sys
import tracemalloc
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import pairwise
from unittest.mock import patch
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from adtally.analysis.deliveries import check_report_completeness
from adtally.operators.pages import flatten
from adtally.operators.reports import ACCOUNT_REPORT, AD_REPORT
from adtally.plans.publishing import publish_to_database
from adtally.schemas import (
    AD_KEY,
    EXPORTED_AD_DAY_SCHEMA,
    LOAD_RUN_SCHEMA,
    PAGE_SCHEMA,
    RAW_AD_SCHEMA,
)
from adtally.sinks.database import Database
from adtally.sources import platform
from adtally.sources.landing import Landing
from adtally.sources.platform import (
    HttpPlatform,
    PlatformError,
    RateLimit,
    ReportRequest,
    build_response,
    iter_report_pages,
)
from adtally.sources.tables import STORED_TABLES
from adtally.store.publish import load_and_publish, prepare, publish
from adtally.store.store import Store
from tests.support import (
    Stop,
    entries,
    make_df,
    page,
    make_raw_row,
    run_sql,
    make_stored_row,
    values,
    write_tables,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST = ReportRequest(
    "act/1", "ad", tuple(RAW_AD_SCHEMA), date(2025, 1, 1), date(2025, 1, 8)
)
CLIENT = HttpPlatform("https://ads.example/v1/", "made-up-token")


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(platform, "sleep", sleep_durations.append)
    return sleep_durations


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a function that mocks ``urlopen`` with the given responses or errors and returns a live call log."""

    def mock_responses(*responses):
        calls, remaining = [], iter(responses)

        def fake_urlopen(request, timeout):
            calls.append(request)
            response = next(remaining)
            if isinstance(response, Exception):
                raise response
            return io.StringIO(json.dumps(response))

        monkeypatch.setattr(platform, "urlopen", fake_urlopen)
        return calls

    return mock_responses


def fetch_page_bodies(client, request, rate_limit):
    return [
        row["body"]
        for row in iter_report_pages(client, request, rate_limit)
        if "page" in row
    ]


def make_http_error(code, **headers):
    return HTTPError(
        "",
        code,
        "refused",
        {name.replace("_", "-"): value for name, value in headers.items()},
        None,
    )


def test_client_paginates_by_cursor_and_pauses_before_each_request(answer_with, waits):
    calls = answer_with(
        {
            "data": [{"ad_id": "A"}],
            "paging": {"cursors": {"after": "second"}, "next": "yes"},
        },
        {"data": [], "paging": {"cursors": {"after": "none"}}},
    )
    bodies = [
        json.loads(body) for body in fetch_page_bodies(CLIENT, REQUEST, RateLimit())
    ]
    assert bodies == [
        {"data": [{"ad_id": "A"}], "has_next": True},
        {"data": [], "has_next": False},
    ]
    assert waits == [0.3, 0.3]

    first_url, second_url = (urlparse(call.full_url) for call in calls)
    assert first_url.path == "/v1/act%2F1/insights"
    assert json.loads(parse_qs(first_url.query)["time_range"][0]) == {
        "since": "2025-01-01",
        "until": "2025-01-08",
    }
    assert parse_qs(second_url.query) == {
        **parse_qs(first_url.query),
        "after": ["second"],
    }
    assert calls[0].get_header("Authorization") == "Bearer made-up-token"
    assert "made-up-token" not in calls[0].full_url + repr(CLIENT)


def test_transient_failures_are_retried_with_backoff(answer_with, waits):
    answer_with(
        make_http_error(503),
        TimeoutError(),
        make_http_error(429, Retry_After="60"),
        {"data": []},
    )
    assert list(fetch_page_bodies(CLIENT, REQUEST, RateLimit(pause=0))) == [
        '{"data":[],"has_next":false}'
    ]
    assert [seconds for seconds in waits if seconds] == [2, 4, 60]


@pytest.mark.parametrize("code, attempts", [(403, 1), (429, 3)])
def test_persistent_failure_yields_error_page(answer_with, waits, code, attempts):
    calls = answer_with(*[make_http_error(code)] * 9)
    [body] = fetch_page_bodies(CLIENT, REQUEST, RateLimit(retries=2))
    assert (json.loads(body)["error"]["code"], len(calls)) == (code, attempts)


class OneDayPerPageClient:
    def page(self, request, cursor):
        if request.account == "closed" and cursor or request.since > request.until:
            raise PlatformError(403, "no access")
        day = date.fromordinal(int(cursor)) if cursor else request.since
        row = {"ad_id": request.account, "date_start": str(day), "date_stop": str(day)}
        return build_response(
            [row], str(day.toordinal() + 1) if day < request.until else None
        )


def test_fetch_lands_reports_for_each_run_lookback_window(spark, tmp_path):
    runs = [
        {
            "run_id": run_id,
            "request_account_id": account,
            "started_at": "2025-01-10T01:00",
            "days_back": days_back,
        }
        for run_id, (account, days_back) in enumerate(
            [("a", None), ("a", 0), ("closed", 3), ("a", -1)]
        )
    ]
    landing = Landing(spark, tmp_path)
    rate_limit = RateLimit(connections=2, pause=0)
    result = platform.fetch_reports(
        make_df(spark, LOAD_RUN_SCHEMA, runs),
        lambda run: OneDayPerPageClient(),
        landing,
        rate_limit,
    )
    assert values(result.failures(), "run_id", "outcome", "pages_read") == [
        (2, "ads_failed", 1),
        (3, "ads_failed", 0),
    ]

    reports_df = check_report_completeness(
        landing.pages(AD_REPORT), landing.pages(ACCOUNT_REPORT)
    )
    assert values(reports_df, "report", "run_id", "row_count", "complete") == [
        *(
            (report, *run)
            for report in ("account", "ad")
            for run in ((0, 8, True), (1, 1, True))
        ),
        ("ad", 2, 1, False),
        ("ad", 3, 0, False),
    ]
    first_run_df = flatten(landing.pages(AD_REPORT), AD_REPORT).where("run_id = 0")
    assert values(first_run_df, "page", "day(date_start)") == list(
        enumerate(range(3, 11), start=1)
    )


def test_upsert_inserts_then_updates_in_batches(spark, tmp_path):
    database = Database.sqlite(str(tmp_path / "db"), connections=1)
    database.create_table("ads", EXPORTED_AD_DAY_SCHEMA, "id", AD_KEY, AD_KEY)
    initial_rows = [
        make_stored_row(
            ad_id=str(n), id=f"old {n}", spend=1, ad_name="x", created_at="2025-01-01"
        )
        for n in range(1001)
    ]
    assert database.upsert(
        make_df(spark, EXPORTED_AD_DAY_SCHEMA, initial_rows), "ads", AD_KEY
    ) == (1001, 3)

    updated_row = make_stored_row(
        ad_id="7",
        spend="2.5",
        adset_name="it's 🔥",
        created_at="2025-02-02",
        updated_at="2025-02-02",
    )
    database.upsert(
        make_df(spark, EXPORTED_AD_DAY_SCHEMA, [updated_row]), "ads", AD_KEY
    )
    assert database.execute("SELECT count(*), sum(spend) FROM ads") == [(1001, 1002.5)]
    assert database.execute(
        "SELECT id, ad_name, adset_name, created_at, updated_at FROM ads WHERE ad_id = '7'"
    ) == [
        (
            "old 7",
            None,
            "it's 🔥",
            "2025-01-01 00:00:00+00:00",
            "2025-02-02 00:00:00+00:00",
        )
    ]


@pytest.mark.parametrize("data", ["rough", "empty"])
def test_publish_is_idempotent(spark, data_dirs, tmp_path, data):
    database = Database.sqlite(str(tmp_path / "db"))
    for _ in range(2):
        results = publish_to_database(spark, data_dirs[data], database).collect()
    for table, source in zip(
        ("ad_days", "account_days", "monthly_summary"), STORED_TABLES
    ):
        _, ids = run_sql(data_dirs[data], f"SELECT id FROM {source} ORDER BY id")
        assert database.execute(f"SELECT id FROM {table} ORDER BY id") == ids
        assert sum(
            result.rows_sent for result in results if result.table_name == table
        ) == len(ids)
    assert all(result.rows_sent == result.rows_in_database for result in results)
    assert database.execute("SELECT count(creator_1) FROM ad_days") == [(0,)]


@pytest.mark.parametrize(
    "row",
    ["'1','b','d','d'", "'2','a','d','e'", "NULL,'b','d','d'", "'2','b','d',NULL"],
)
def test_database_enforces_declared_constraints(tmp_path, row):
    database = Database.sqlite(str(tmp_path / "db"))
    insert_sql = "INSERT INTO account_days"
    prepare(database)
    database.execute(
        f"{insert_sql} (id, account_id, date_start, date_stop) VALUES ('1', 'a', 'd', 'd')"
    )
    with pytest.raises(sqlite3.IntegrityError):
        database.execute(
            f"{insert_sql} (id, account_id, date_start, date_stop) VALUES ({row})"
        )


def test_daily_run_publishes_only_changed_rows_even_after_crash(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    landing = Landing(spark, tmp_path / "landing")
    database = Database.sqlite(str(tmp_path / "db"))
    exported_rows = [
        make_stored_row(
            "2024-12-01",
            ad_id="at the limit",
            spend="1000.04",
            purchase_value="5500.22",
        ),
        make_stored_row(ad_id="protected", fetched_at="2025-03-01"),
    ]
    store.set_up(make_df(spark, EXPORTED_AD_DAY_SCHEMA, exported_rows))
    rows = make_raw_row(ad_id="protected"), make_raw_row(
        spend="1000.04", action_values=entries(("purchase", "5500.23"))
    )
    landing.land(AD_REPORT, make_df(spark, PAGE_SCHEMA, [page(*rows)]))

    with patch.object(Database, "upsert", side_effect=Stop), pytest.raises(Stop):
        load_and_publish(store, landing, database, as_of=date(2025, 1, 12))
    load_and_publish(store, landing, database, as_of=date(2025, 1, 12))
    assert (
        database.execute("SELECT ad_id, id FROM ad_days")
        == values(store.ad_days(), "ad_id", "id")[:1]
    )
    assert database.execute("SELECT count(*) FROM monthly_summary") == [(2,)]

    publish(database, store.ad_days(), store.account_days(), store.summary())
    assert database.execute("SELECT ad_id, spend FROM champion_ads") == [("A", 1000.04)]


def count_commits(db_path) -> int:
    """Return the number of write transactions, read from the file change counter in the SQLite header."""
    return int.from_bytes(db_path.read_bytes()[24:28])


@pytest.mark.parametrize(
    "settings, expected",
    [({}, 1), ({"staged_rows": 1000}, 3), ({"staged_rows": None}, 5)],
)
def test_sqlite_commits_once_per_chunk(spark, tmp_path, settings, expected):
    database = Database.sqlite(str(tmp_path / "db"), connections=1, **settings)
    database.create_table("ads", EXPORTED_AD_DAY_SCHEMA, "id", AD_KEY, AD_KEY)
    rows = [make_stored_row(ad_id=str(n)) for n in range(2500)]
    commits_before = count_commits(tmp_path / "db")
    write_stats = database.upsert(
        make_df(spark, EXPORTED_AD_DAY_SCHEMA, rows), "ads", AD_KEY
    )
    assert count_commits(tmp_path / "db") - commits_before == expected
    assert write_stats.rows == 2500 and write_stats.batches >= 5
    assert sorted(database.execute("SELECT id, ad_id FROM ads")) == sorted(
        (row["id"], row["ad_id"]) for row in rows
    )


class RecordingListingClient:
    def __init__(self, run):
        self.recorded = run["recorded"]

    def page(self, request, cursor):
        is_iterator = iter(self.recorded) is self.recorded
        return build_response(
            [
                is_iterator,
                *(
                    f"{response['report']} {response['page']}"
                    for response in self.recorded
                ),
            ],
            None,
        )


def test_recorded_pages_are_streamed_to_their_run_in_request_order(spark, tmp_path):
    run = {"request_account_id": "a", "started_at": "2025-01-10"}
    runs_df = make_df(
        spark, LOAD_RUN_SCHEMA, [{"run_id": run_id, **run} for run_id in (1, 2)]
    )
    reversed_pages = (page(report="ad", page=n) for n in range(70, 0, -1))
    pages = [page(report="account"), page(report="ad", run_id=3), *reversed_pages]
    landing = Landing(spark, tmp_path)
    recorded_df = make_df(spark, {**PAGE_SCHEMA, "report": "string"}, pages)
    original_settings = spark.conf.getAll
    platform.fetch_reports(
        runs_df,
        RecordingListingClient,
        landing,
        RateLimit(connections=1, pause=0),
        recorded_df,
    )
    data_by_run = {
        run_id: json.loads(body)["data"]
        for run_id, body in values(landing.pages(AD_REPORT), "run_id", "body")
    }
    assert data_by_run == {
        1: [True, *(f"ad {n}" for n in range(1, 71)), "account 1"],
        2: [True],
    }
    assert spark.conf.getAll == original_settings


def test_daily_run_commits_once_per_task(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    landing = Landing(spark, tmp_path / "landing")
    database = Database.sqlite(str(tmp_path / "db"), connections=1)
    landing.land(
        AD_REPORT,
        make_df(
            spark,
            PAGE_SCHEMA,
            [page(*(make_raw_row(ad_id=str(n)) for n in range(1200)))],
        ),
    )
    prepare(database)
    commits_before = count_commits(tmp_path / "db")
    load_and_publish(store, landing, database, as_of=date(2025, 1, 12))
    assert count_commits(tmp_path / "db") - commits_before == len(
        ["ad_days", "monthly_summary"]
    )
    assert sorted(database.execute("SELECT ad_id, id FROM ad_days")) == values(
        store.ad_days(), "ad_id", "id"
    )


class IdRangeTracker(sqlite3.Connection):
    """Connection that records a task's minimum and maximum staged ID in the ``spans`` table on close."""

    def close(self):
        if self.execute("SELECT 1 FROM sqlite_temp_master").fetchall():
            self.execute("INSERT INTO spans SELECT min(id), max(id) FROM staged_rows")
            self.commit()
        super().close()


def test_initial_load_transactions_write_disjoint_id_ranges(spark, tmp_path):
    database = Database.sqlite(str(tmp_path / "db"), connections=1, staged_rows=500)
    database = replace(
        database, connect=partial(database.connect, factory=IdRangeTracker)
    )
    database.execute("CREATE TABLE spans (low text, high text)")
    rows = [
        make_stored_row(ad_id=f"{n:04}", id=f"{n * 777 % 2000:04}") for n in range(2000)
    ]
    publish_to_database(spark, write_tables(tmp_path, stored_ad_days=rows), database)
    id_ranges = database.execute(
        "SELECT low, high FROM spans WHERE low IS NOT NULL ORDER BY low"
    )
    assert len(id_ranges) == 4 and all(
        high < low for (_, high), (low, _) in pairwise(id_ranges)
    )
    assert database.execute("SELECT id FROM ad_days ORDER BY ad_id") == [
        (row["id"],) for row in rows
    ]


@pytest.fixture
def empty_ads(tmp_path):
    database = Database.sqlite(str(tmp_path / "db"), connections=1)
    database.create_table("ads", EXPORTED_AD_DAY_SCHEMA, "id", AD_KEY, ("id", *AD_KEY))
    return database


def bulk_load_ads(spark, database, *id_pairs):
    rows = [make_stored_row(id=row_id, ad_id=ad_id) for row_id, ad_id in id_pairs]
    return database.fill(
        make_df(spark, EXPORTED_AD_DAY_SCHEMA, rows), "ads", "id", AD_KEY, ["id"]
    )


def table_names(database):
    return [
        name
        for (name,) in database.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        )
    ]


def test_bulk_load_preserves_constraints_indexes_and_views(spark, empty_ads):
    empty_ads.execute("CREATE INDEX by_name ON ads (ad_name)")
    empty_ads.execute(
        "CREATE VIEW listed AS SELECT id, ad_id FROM ads INDEXED BY by_name WHERE ad_name IS NULL"
    )
    with patch.object(Database, "upsert", side_effect=Stop):
        assert bulk_load_ads(spark, empty_ads, "1a", "2b") == (2, 1)
    assert empty_ads.execute("SELECT * FROM listed ORDER BY id") == [
        ("1", "a"),
        ("2", "b"),
    ]
    assert table_names(empty_ads) == ["ads"]
    insert_sql = "INSERT INTO ads (id, ad_id, date_start, date_stop) SELECT {}, date_start, date_stop FROM ads LIMIT 1"
    for invalid_values in ("'1', 'c'", "'3', 'a'", "NULL, 'c'", "'3', NULL"):
        with pytest.raises(sqlite3.IntegrityError):
            empty_ads.execute(insert_sql.format(invalid_values))


@pytest.mark.parametrize("second", ["1a", "2a"])
def test_bulk_load_upserts_rows_with_duplicate_keys(spark, empty_ads, second):
    assert bulk_load_ads(spark, empty_ads, "1a", second).rows == 2
    assert (empty_ads.execute("SELECT id, ad_id FROM ads"), table_names(empty_ads)) == (
        [("1", "a")],
        ["ads"],
    )


@pytest.mark.parametrize("second, rule", [("1b", "UNIQUE"), (("2", None), "NOT NULL")])
def test_failed_bulk_load_leaves_no_rows_or_staging_tables(
    spark, empty_ads, second, rule
):
    with pytest.raises(PythonException, match=f"{rule} constraint failed"):
        bulk_load_ads(spark, empty_ads, "1a", second)
    assert (empty_ads.execute("SELECT id FROM ads"), table_names(empty_ads)) == (
        [],
        ["ads"],
    )


def test_bulk_load_preserves_rows_from_concurrent_writer(spark, empty_ads):
    original_write = Database._write

    def write_after_concurrent_insert(*args):
        empty_ads.execute(
            "INSERT OR IGNORE INTO ads (id, ad_id, date_start, date_stop) VALUES ('2', 'b', 'd', 'd')"
        )
        return original_write(*args)

    with patch.object(Database, "_write", write_after_concurrent_insert):
        bulk_load_ads(spark, empty_ads, "1a")
    assert empty_ads.execute("SELECT id, ad_id FROM ads ORDER BY id") == [
        ("1", "a"),
        ("2", "b"),
    ]


class ReplayingClient(RecordingListingClient):
    def page(self, request, cursor):
        return platform.PageResponse(next(self.recorded)["body"])


def test_fetch_task_peak_memory_is_bounded_for_large_pages():
    bodies = [
        build_response(
            [{"ad_name": f"{n:02}" * 500_000}], "next" if n < 69 else None
        ).body
        for n in range(70)
    ]
    run = {
        "run_id": 1,
        "request_account_id": "a",
        "since": REQUEST.since,
        "until": REQUEST.until,
        "recorded": None,
    }
    input_batch = pa.RecordBatch.from_pylist(
        [run, *({**run, "recorded": {"body": body}} for body in bodies)]
    )
    tracemalloc.start()
    try:
        output_batches = list(
            platform._fetch_runs(
                ReplayingClient, RateLimit(pause=0), {"ad": ()}, iter([input_batch])
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pa.Table.from_batches(output_batches)["body"].to_pylist() == [*bodies, None]
    assert peak_bytes < 8 * len(bodies[0])
