"""End-to-end CLI tests, from an empty directory to the dashboard database."""

import pytest

from adtally import cli
from adtally.operators.reports import AD_REPORT
from adtally.plans import sql
from adtally.sinks.database import Database
from adtally.store.store import Store
from tests.support import values
from tests.test_connectors import OneDayPerPageClient


@pytest.fixture
def fetch_options(tmp_path, monkeypatch):
    """Return CLI options to fetch three days for two accounts, using a dummy token and no network calls."""
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up-token")
    monkeypatch.setattr(cli, "HttpPlatform", lambda url, token: OneDayPerPageClient())
    accounts_file = tmp_path / "accounts.txt"
    accounts_file.write_text("a\n\n b \na\n")
    return [
        "--url",
        "https://ads.example",
        "--accounts",
        str(accounts_file),
        "--days-back",
        "2",
        "--pause",
        "0",
    ]


def test_daily_job_fetches_and_loads_each_listed_account(
    spark, tmp_path, fetch_options
):
    store = Store(spark, tmp_path / "store")
    cli.main(
        [
            "run",
            "--store",
            store.root,
            "--landing",
            str(tmp_path / "landing"),
            *fetch_options,
        ]
    )
    assert (
        values(store.ad_days(), "ad_id")
        == values(store.account_days(), "account_id")
        == ["a"] * 3 + ["b"] * 3
    )
    assert store.current_summary().count() == 1


def test_daily_job_publishes_complete_runs_then_fails_on_incomplete_runs(
    spark, tmp_path, fetch_options
):
    (tmp_path / "accounts.txt").write_text("a\nclosed\n")
    store = Store(spark, tmp_path / "store")
    db_path = str(tmp_path / "db")
    path_options = ["--store", store.root, "--landing", str(tmp_path / "landing")]
    with pytest.raises(SystemExit, match="1 runs did not"):
        cli.main(
            ["run", *path_options, "--publish", "--sqlite", db_path, *fetch_options]
        )
    assert Database.sqlite(db_path).execute("SELECT ad_id FROM ad_days") == [("a",)] * 3
    assert values(store.quarantine.pages(AD_REPORT), "request_account_id", "page") == [
        ("closed", 1),
        ("closed", 2),
    ]

    cli.main(
        [
            "hand-over",
            "--store",
            store.root,
            "--account",
            "a",
            "--to",
            str(tmp_path / "own"),
        ]
    )
    assert (
        values(Store(spark, tmp_path / "own").account_days(), "account_id") == ["a"] * 3
    )
    cli.main(["revoke", *path_options, "--fetched", "2000-01-01", "2999-01-01"])
    assert store.control_totals().isEmpty()


def test_follow_command_loads_each_landed_file_once(spark, tmp_path, fetch_options):
    store = Store(spark, tmp_path / "store")
    landing_options = ["--landing", str(tmp_path / "landing")]
    cli.main(["fetch", *landing_options, *fetch_options])
    for _ in range(2):
        cli.main(["follow", "--store", store.root, *landing_options])
    assert (store.ad_days().count(), store.ad_table.version().number) == (6, 1)


def test_command_is_required():
    with pytest.raises(SystemExit):
        cli.main([])
