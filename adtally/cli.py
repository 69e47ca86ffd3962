"""Command-line interface to set up a store, fetch and load reports, refresh, query and publish."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from adtally.analysis.champions import get_top_champions_for_month
from adtally.functions.dates import DEFAULT_DAYS_BACK, DateWindow, utc_now
from adtally.operators.conform import create_empty_df
from adtally.operators.creators import Roster
from adtally.operators.pages import flatten
from adtally.operators.reports import REPORTS
from adtally.schemas import ROSTER_SCHEMA, to_ddl
from adtally.sinks.database import Database
from adtally.sinks.table import GRAINS
from adtally.sources.landing import Landing
from adtally.sources.platform import FetchResult, HttpPlatform, RateLimit, fetch_reports
from adtally.sources.tables import SCHEMAS, Tables
from adtally.store.load import LoadResult, Load, load_landed
from adtally.store.publish import (
    load_and_publish,
    prepare,
    publish,
    publish_written_rows,
)
from adtally.store.store import Store
from adtally.store.upkeep import LoadHistory, hand_over, replace_roster, revoke_loads
from adtally.store.views import SqlReader, register_catalog_views
from adtally.streaming.restatements import StoreUpdater

# Read secrets from environment variables so that they never appear in the process list.
TOKEN_ENV_VAR = "ADTALLY_PLATFORM_TOKEN"
DSN_ENV_VAR = "ADTALLY_DATABASE_DSN"

Command = Callable[[SparkSession, argparse.Namespace], None]


def _open_store(
    spark: SparkSession, options: argparse.Namespace, grain: str = "day"
) -> Store:
    store = Store(spark, options.store, grain)
    if options.catalog_database:
        register_catalog_views(store, options.catalog_database)
    return store


def _read_roster(spark: SparkSession, options: argparse.Namespace) -> Roster | None:
    return (
        Roster(spark.read.schema(to_ddl(ROSTER_SCHEMA)).parquet(options.roster))
        if options.roster
        else None
    )


def _set_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the store's tables and import any exported rows."""
    exported_tables = Tables(spark, options.exports).stored() if options.exports else {}
    _open_store(spark, options, options.grain).set_up(
        **exported_tables, roster=_read_roster(spark, options)
    )


def _create_database_client(options: argparse.Namespace) -> Database:
    if options.sqlite:
        return Database.sqlite(options.sqlite)
    return Database(
        partial(import_module(options.client).connect, os.environ[DSN_ENV_VAR])
    )


def _fetch_accounts(
    spark: SparkSession, options: argparse.Namespace, started_at: datetime
) -> FetchResult:
    accounts = spark.read.text(options.accounts).selectExpr(
        "trim(value) AS request_account_id"
    )
    runs = (
        accounts.where("request_account_id != ''")
        .distinct()
        .withColumns(
            {"started_at": F.lit(started_at), "days_back": F.lit(options.days_back)}
        )
        .withColumn("run_id", F.xxhash64("request_account_id", "started_at"))
    )
    platform = HttpPlatform(options.url, os.environ[TOKEN_ENV_VAR])
    rate_limit = RateLimit(options.connections, options.pause)
    return fetch_reports(
        runs, lambda run: platform, Landing(spark, options.landing), rate_limit
    )


def _fail_if_incomplete(fetch_result: FetchResult) -> None:
    if failure_count := fetch_result.failures().count():
        fetch_result.failures().show(truncate=False)
        raise SystemExit(f"{failure_count} runs did not get both reports whole")


def _print_load_summary(result: LoadResult) -> None:
    print(
        f"loaded {result.valid_rows} rows of {len(result.days)} dates, quarantined {result.invalid_rows}"
    )


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch both reports for each listed account into the landing directory. Fail if any is incomplete."""
    _fail_if_incomplete(_fetch_accounts(spark, options, utc_now()))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load both landed reports for the lookback window and refresh the summary."""
    load_fn = (
        partial(load_and_publish, database=_create_database_client(options))
        if options.publish
        else load_landed
    )
    load_kwargs = {
        name: getattr(options, name)
        for name in ("days_back", "as_of", "account", "strict", "incremental")
    }
    landing = Landing(spark, options.landing)
    roster = _read_roster(spark, options)
    _print_load_summary(
        load_fn(_open_store(spark, options), landing, roster=roster, **load_kwargs)
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the daily job: fetch, load complete reports, refresh the summary, then fail if any were incomplete."""
    now = utc_now()
    window = DateWindow.lookback(options.days_back, now.date())
    load = Load(
        _open_store(spark, options),
        _read_roster(spark, options),
        window,
        options.strict,
        now,
    )
    if options.publish:
        prepare(_create_database_client(options))
    fetch_result = _fetch_accounts(spark, options, now)
    load_result = load.run_fetched(fetch_result, options.incremental)
    if options.publish:
        publish_written_rows(_create_database_client(options), load_result)
    _print_load_summary(load_result)
    _fail_if_incomplete(fetch_result)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load every landed file exactly once with a checkpointed stream, regardless of report date."""
    landing = Landing(spark, options.landing)
    streams = (
        flatten(
            landing.stream(report, options.files_per_batch),
            report,
            keep_unreadable=True,
        )
        for report in REPORTS
    )
    StoreUpdater(_open_store(spark, options), _read_roster(spark, options)).start(
        *streams, every=options.every
    ).awaitTermination()


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the monthly summary without loading new data."""
    _open_store(spark, options).refresh_summary(months=options.months)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the current month's summary and top champion ads."""
    store = _open_store(spark, options)
    store.current_summary(options.as_of).drop("id").show(truncate=False, vertical=True)
    get_top_champions_for_month(store.ad_days(), options.as_of, options.top).show(
        options.top, truncate=False
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement against ad_days, account_days, monthly_summary and champion_ads."""
    SqlReader(_open_store(spark, options)).sql(options.statement).show(
        options.rows, truncate=False
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the store's tables into the dashboard database."""
    store = _open_store(spark, options)
    months = options.months
    publish(
        _create_database_client(options),
        store.ad_days(months),
        store.account_days(months),
        store.summary(),
    ).show()


def _retag(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the store's creator roster and retag the stored rows."""
    print(
        f"retagged {replace_roster(_open_store(spark, options), _read_roster(spark, options)).count()} rows"
    )


def _revoke(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back loads fetched in a date range, restoring rows from the remaining landed pages and exports."""
    raw_reports = (
        flatten(Landing(spark, options.landing).pages(report), report)
        for report in REPORTS
    )
    exports = (
        (
            Tables(spark, options.exports).read(name)
            if options.exports
            else create_empty_df(spark, SCHEMAS[name])
        )
        for name in ("stored_ad_days", "stored_account_days")
    )
    revoked = revoke_loads(
        _open_store(spark, options),
        DateWindow(*options.fetched),
        LoadHistory(*raw_reports, *exports),
    )
    print(f"restored or removed {revoked.count()} ad rows")


def _migrate_account(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate an account to a separate store."""
    hand_over(_open_store(spark, options), options.account, options.to)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact recent writes into their partitions without waiting for scheduled compaction."""
    for table in _open_store(spark, options).tables:
        table.compact()


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List directories no longer used by any table, for cleanup by a retention job."""
    for table in _open_store(spark, options).tables:
        for folder in table.unused_folders():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Command, requires_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if requires_store:
            subparser.add_argument("--store", required=True, help="the store's folder")
            subparser.add_argument(
                "--catalog-database",
                help="keep the store registered in this catalog database",
            )
        return subparser

    setup_cmd = add_command("set-up", _set_up)
    setup_cmd.add_argument(
        "--grain",
        choices=GRAINS,
        default="day",
        help="what one partition of the facts holds",
    )

    fetch_cmd = add_command("fetch", _fetch, requires_store=False)

    load_cmd = add_command("load", _load)
    load_cmd.add_argument("--account", help="load only this account's pages")

    run_cmd = add_command("run", _run)
    run_cmd.set_defaults(account=None)

    stream_cmd = add_command("follow", _stream)
    stream_cmd.add_argument(
        "--every", help='keep running, with a batch this often, such as "5 minutes"'
    )
    stream_cmd.add_argument(
        "--files-per-batch",
        type=int,
        help="take at most this many files of a report at once",
    )

    refresh_cmd = add_command("refresh", _refresh)

    report_cmd = add_command("report", _report)
    report_cmd.add_argument(
        "--top", type=int, default=10, help="how many champions to show"
    )

    sql_cmd = add_command("sql", _sql)
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument("--rows", type=int, default=100, help="how many rows to show")

    publish_cmd = add_command("publish", _publish)
    retag_cmd = add_command("retag", _retag)

    revoke_cmd = add_command("revoke", _revoke)
    revoke_cmd.add_argument(
        "--fetched",
        required=True,
        nargs=2,
        type=date.fromisoformat,
        help="first and last UTC date",
    )

    migrate_cmd = add_command("hand-over", _migrate_account)
    migrate_cmd.add_argument("--account", required=True, help="the account that leaves")
    migrate_cmd.add_argument("--to", required=True, help="the folder of its new store")

    add_command("compact", _compact)
    add_command("unused", _list_unused_folders)

    for cmd in (setup_cmd, revoke_cmd):
        cmd.add_argument(
            "--exports",
            help="a folder with stored_ad_days, stored_account_days and stored_summary",
        )
    for cmd in (load_cmd, run_cmd, publish_cmd):
        cmd.add_argument(
            "--sqlite",
            help=f"an SQLite file, instead of the database in ${DSN_ENV_VAR}",
        )
        cmd.add_argument(
            "--client", default="psycopg", help="the DB-API module to connect with"
        )
    for cmd in (fetch_cmd, run_cmd):
        cmd.add_argument(
            "--url",
            required=True,
            help=f"the platform's base URL; the token is in ${TOKEN_ENV_VAR}",
        )
        cmd.add_argument(
            "--accounts", required=True, help="a text file with one account id per line"
        )
        cmd.add_argument(
            "--connections",
            type=int,
            default=RateLimit.connections,
            help="calls at the same time",
        )
        cmd.add_argument(
            "--pause",
            type=float,
            default=RateLimit.pause,
            help="seconds between a connection's calls",
        )
    for cmd in (fetch_cmd, load_cmd, run_cmd, stream_cmd, revoke_cmd):
        cmd.add_argument("--landing", required=True, help="the folder of landed pages")
    for cmd in (fetch_cmd, load_cmd, run_cmd):
        cmd.add_argument(
            "--days-back",
            type=int,
            default=DEFAULT_DAYS_BACK,
            help="how many past days to re-read",
        )
    for cmd in (load_cmd, run_cmd):
        cmd.add_argument(
            "--strict",
            action="store_true",
            help="stop on invalid input instead of quarantining it",
        )
        cmd.add_argument(
            "--incremental",
            action="store_true",
            help="refresh only the months that the load touches",
        )
        cmd.add_argument(
            "--publish",
            action="store_true",
            help="send the rows written to the dashboard database",
        )
    for cmd in (setup_cmd, load_cmd, run_cmd, stream_cmd, retag_cmd):
        cmd.add_argument(
            "--roster",
            required=cmd is retag_cmd,
            help="a Parquet table with priority, alias and creator",
        )
    for cmd in (load_cmd, report_cmd):
        cmd.add_argument(
            "--as-of", type=date.fromisoformat, help="the date to take as today"
        )
    for cmd in (refresh_cmd, publish_cmd):
        cmd.add_argument(
            "--months",
            nargs="+",
            metavar="YYYY-MM",
            help="only these months of the facts",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the Spark session configured by ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    options.action(SparkSession.builder.appName("adtally").getOrCreate(), options)
