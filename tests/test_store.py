"""Tests for loading an on-disk store: upsert semantics, audit columns and failure recovery."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.files import Folder
from adtally.functions.dates import DateWindow
from adtally.operators.constraints import ConstraintViolation
from adtally.operators.reports import ACCOUNT_REPORT, AD_REPORT
from adtally.schemas import (
    ACCOUNT_FEED_SCHEMA,
    AD_DAY_SCHEMA,
    AD_FEED_SCHEMA,
    EXPORTED_ACCOUNT_DAY_SCHEMA,
    EXPORTED_AD_DAY_SCHEMA,
    MEASURES_SCHEMA,
    PAGE_SCHEMA,
)
from adtally.sinks.log import BatchLog
from adtally.sinks.quarantine import InvalidInputError
from adtally.sinks.table import GRAINS
from adtally.sources.landing import Landing
from adtally.store.load import Load, load_landed
from adtally.store.store import Store
from tests.support import (
    Stop,
    at,
    make_df,
    assign_positions,
    page,
    make_raw_row,
    rows_written,
    crash_before_write,
    make_stored_row,
    values,
)


@pytest.fixture
def store(spark, tmp_path):
    empty_store = Store(spark, tmp_path / "store")
    empty_store.set_up()
    return empty_store


def ad_feed(store, *rows):
    return make_df(store.spark, AD_FEED_SCHEMA, assign_positions(*rows))


def make_feeds(store, *rows):
    return ad_feed(store, *rows), make_df(
        store.spark, ACCOUNT_FEED_SCHEMA, assign_positions(*rows)
    )


def load_ads(store, run_id, *rows):
    """Load ad rows as run ``run_id``, using that day of March as the run time and default fetch time."""
    run_date = f"2025-03-{run_id:02d}"
    feed_rows = (
        {**row, "fetched_at": run_date, "run_id": run_id, **row.get("replay", {})}
        for row in rows
    )
    return Load(store, run_time=at(run_date)).ads(ad_feed(store, *feed_rows))


def ad_table(store):
    audit_day_exprs = map(march_day, ("created_at", "updated_at"))
    return values(
        store.ad_days(),
        "date_format(date_start, 'MM-dd')",
        "spend",
        "ad_name",
        *audit_day_exprs,
    )


def march_day(instant):
    return f"(unix_seconds({instant}) - {at('2025-02-28').timestamp():.0f}) div 86400"


@pytest.mark.parametrize("grain", GRAINS)
def test_sequential_loads_upsert_latest_rows(spark, tmp_path, grain):
    store = Store(spark, tmp_path, grain)
    initial_rows = [
        make_raw_row("2025-01-05", spend="10", ad_name="x"),
        make_raw_row("2025-01-31", spend="20", ad_name="x"),
    ]
    load_ads(store, 1, *initial_rows)
    initial_ids = set(values(store.ad_days(), "id"))

    load_ads(
        store,
        2,
        make_raw_row("2025-01-31", spend="25"),
        make_raw_row("2025-02-01", spend="30"),
    )
    assert ad_table(store) == [
        ("01-05", 10, "x", 1, 1),
        ("01-31", 25, None, 1, 2),
        ("02-01", 30, None, 2, 2),
    ]

    version = store.ad_table.version()
    load_ads(store, 3)
    assert store.ad_table.version() == version

    load_ads(
        store,
        4,
        make_raw_row("2025-02-01", spend="31"),
        make_raw_row("2025-02-01", spend="32"),
    )
    changed_partitions = [
        partition
        for partition, writes in store.ad_table.version().writes.items()
        if writes != version.writes[partition]
    ]
    assert changed_partitions == [version.partition_of("2025-02-01")]

    load_ads(
        store,
        5,
        *(
            {**row, "replay": {"fetched_at": "2025-03-01", "run_id": 1}}
            for row in initial_rows
        ),
    )
    assert ad_table(store) == [
        ("01-05", 10, "x", 1, 5),
        ("01-31", 25, None, 1, 2),
        ("02-01", 32, None, 2, 4),
    ]
    assert initial_ids < set(values(Store(spark, tmp_path).ad_days(), "id"))


@pytest.mark.parametrize("grain", GRAINS)
def test_reopened_store_keeps_partition_grain_and_writes_only_loaded_rows(
    spark, tmp_path, grain
):
    initial_rows = (
        make_raw_row(f"2025-01-0{day}", ad_id=str(i))
        for day in (5, 6)
        for i in range(200)
    )
    load_ads(Store(spark, tmp_path, grain), 1, *initial_rows)
    reopened_store = Store(spark, tmp_path)
    with rows_written(tmp_path) as row_counts:
        load_ads(reopened_store, 2, make_raw_row("2025-01-06", ad_id="7"))
    assert (
        row_counts == {"ad_days": 1}
        and len(reopened_store.ad_table.version().partition_by)
        == GRAINS.index(grain) + 1
    )
    assert reopened_store.ad_days(["2025-01"]).dtypes == list(AD_DAY_SCHEMA.items())
    assert reopened_store.ad_days(["2025-01"]).count() == 400


def test_scheduled_compaction_rewrites_only_updated_partitions(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr("adtally.sinks.table.COMPACT_EVERY", 3)
    load_ads(
        store,
        1,
        *(
            make_raw_row(f"2025-01-0{day}", ad_id=ad_id, spend="1")
            for day in (5, 6)
            for ad_id in "ABC"
        ),
    )
    with rows_written(tmp_path / "store") as row_counts:
        result = load_ads(store, 2, make_raw_row("2025-01-06", spend="2"))
    assert row_counts == {"ad_days": 1 + 3} and values(
        result.written["ad_days"], "spend"
    ) == [2]
    assert [len(writes) for writes in store.ad_table.version().writes.values()] == [
        1,
        1,
    ]
    assert values(store.ad_days(), "spend") == [1] * 5 + [2]


def test_date_stop_is_part_of_ad_key_but_not_account_key(store):
    for run_id, date_stop in enumerate(["2025-01-10", "2025-01-11"]):
        Load(store).run(
            *make_feeds(store, make_raw_row(date_stop=date_stop, run_id=run_id))
        )
    assert values(store.ad_days(), "day(date_stop)") == [10, 11]
    assert values(store.account_days(), "day(date_stop)") == [11]


def test_fetch_time_tiebreak_ignores_load_order(store):
    for run_id in (2, 1):
        Load(store).ads(ad_feed(store, make_raw_row(spend=str(run_id), run_id=run_id)))
    assert values(store.ad_days(), "spend") == [2]


def test_out_of_order_overlapping_windows_load_combined_range(store):
    feeds = make_feeds(
        store,
        *(make_raw_row(f"2025-01-0{day}", spend=str(2**day)) for day in range(1, 8)),
    )
    for days_back, end_day in ((1, 6), (3, 5)):
        Load(store, window=DateWindow.lookback(days_back, date(2025, 1, end_day))).run(
            *feeds
        )
    assert values(store.summary(), "total_spend") == [4 + 8 + 16 + 32 + 64]


def test_set_up_is_idempotent_and_preserves_later_loads(spark, store):
    exported_df = make_df(
        spark, EXPORTED_AD_DAY_SCHEMA, [make_stored_row(spend=1, id="old")]
    )
    store.set_up(exported_df)
    load_ads(store, 1, make_raw_row(spend="2"), make_raw_row("2025-01-11", spend="3"))
    versions = [table.version() for table in store.tables]
    store.set_up(exported_df)
    assert [table.version() for table in store.tables] == versions

    store.set_up(
        exported_df.union(
            make_df(
                spark, EXPORTED_AD_DAY_SCHEMA, [make_stored_row("2025-01-12", spend=4)]
            )
        )
    )
    assert values(store.ad_days(), "spend", "id = 'old'") == [
        (2, True),
        (3, False),
        (4, False),
    ]


def test_writes_cast_to_schema_and_default_missing_measures_to_zero(spark, store):
    input_schema = dict.fromkeys(
        ("ad_id", "date_start", "date_stop", "spend", "clicks"), "string"
    )
    store.set_up(
        make_df(spark, input_schema, [make_raw_row(spend="1.005", clicks=None)])
    )
    store.ad_table.upsert(
        make_df(
            spark, input_schema, [make_raw_row(spend="1.005", clicks=None, ad_id="B")]
        )
    )
    assert store.ad_days().dtypes == list(AD_DAY_SCHEMA.items())
    assert (
        values(store.ad_days(), "month_year", *MEASURES_SCHEMA)
        == [("2025-01", 0, 1.01, None, 0, 0, 0, 0)] * 2
    )


@pytest.mark.parametrize(
    "keys", [[{}, {}], [{"ad_id": None}], [{"date_start": None}]], ids=str
)
def test_rejects_null_or_duplicate_keys(spark, store, keys):
    invalid_df = make_df(
        spark, EXPORTED_AD_DAY_SCHEMA, [make_stored_row(**key) for key in keys]
    )
    for write in (store.set_up, store.ad_table.upsert):
        with pytest.raises(ConstraintViolation):
            write(invalid_df)
    assert store.ad_days().isEmpty()


def test_failed_write_preserves_existing_data(store):
    load_ads(store, 1, make_raw_row(spend="1"))
    with pytest.raises(PySparkException, match="disk on fire"):
        store.ad_table.rewrite(
            lambda df: df.withColumn("ad_name", F.raise_error(F.lit("disk on fire")))
        )
    assert values(store.ad_days(), "spend") == [1]


def test_reads_have_snapshot_isolation(store):
    load_ads(store, 1, make_raw_row(spend="1"))
    snapshot_df = store.ad_days()
    load_ads(store, 2, make_raw_row(spend="2"))
    assert (values(snapshot_df, "spend"), values(store.ad_days(), "spend")) == (
        [1],
        [2],
    )


def test_second_concurrent_commit_fails(spark, store):
    def commit_concurrent_load(df):
        load_ads(Store(spark, store.root), 1, make_raw_row(spend="1"))
        return df

    with pytest.raises(FileExistsError):
        store.ad_table.rewrite(commit_concurrent_load)
    assert values(store.ad_days(), "spend") == [1]


def test_rewrite_rejects_rows_outside_selected_partitions(spark, store):
    load_ads(store, 1, make_raw_row())
    with pytest.raises(ValueError, match="outside"):
        store.ad_table.rewrite(
            lambda _: make_df(
                spark, EXPORTED_AD_DAY_SCHEMA, [make_stored_row(ad_id="B")]
            ),
            days=["2025-02-01"],
        )


def test_constraint_violation_reports_row_count_per_constraint(spark, store):
    store.set_up(
        account_days=make_df(
            spark, EXPORTED_ACCOUNT_DAY_SCHEMA, [make_stored_row(id="taken")]
        )
    )
    batch = [
        make_stored_row("2025-02-01", id="taken"),
        make_stored_row(id=None),
        make_stored_row("2025-02-02", id=None, date_stop=None),
        *[make_stored_row("2025-02-03", id="twice", account_id=None)] * 2,
    ]
    with pytest.raises(ConstraintViolation, match="repeated_id in 3 rows") as exc_info:
        store.account_table.insert(make_df(spark, EXPORTED_ACCOUNT_DAY_SCHEMA, batch))
    null_counts = {
        "null_id": 2,
        "null_account_id": 2,
        "null_date_start": 0,
        "null_date_stop": 1,
    }
    assert exc_info.value.violations == {
        **null_counts,
        "repeated_id": 3,
        "repeated_key": 1,
    }
    assert values(store.account_days(), "id") == ["taken"]


@pytest.mark.parametrize(
    "fault", [{"id": "taken"}, {"id": None}, {"date_stop": None}], ids=str
)
def test_all_write_methods_enforce_constraints(spark, store, fault):
    store.set_up(
        account_days=make_df(
            spark, EXPORTED_ACCOUNT_DAY_SCHEMA, [make_stored_row(id="taken")]
        )
    )
    table = store.account_table
    invalid_df = make_df(
        spark, EXPORTED_ACCOUNT_DAY_SCHEMA, [make_stored_row("2025-02-01", **fault)]
    )
    for write in (
        table.insert_missing,
        table.append,
        lambda df: table.rewrite(lambda _: df, ["2025-02-01"]),
    ):
        with pytest.raises(ConstraintViolation):
            write(invalid_df)


def test_upsert_defaults_missing_fetch_time_to_run_time(spark, store):
    load_ads(store, 1, make_raw_row(spend="1"))
    store.ad_table.upsert(
        make_df(spark, EXPORTED_AD_DAY_SCHEMA, [make_stored_row(spend=2)]).drop(
            "fetched_at"
        ),
        at("2025-03-09"),
    )
    assert values(store.ad_days(), "spend", march_day("fetched_at")) == [(2, 9)]


@pytest.mark.parametrize("table", ["ad_days", "account_days", "monthly_summary"])
def test_rerun_completes_interrupted_load(spark, store, table):
    Load(store).run(*make_feeds(store, make_raw_row(spend="1", reach="1")))
    feeds = make_feeds(
        store,
        *(
            make_raw_row(day, spend="5", reach="7", run_id=2)
            for day in ("2025-01-10", "2025-02-01")
        ),
    )
    with crash_before_write(table), pytest.raises(Stop):
        Load(store, strict=True).run(*feeds)

    reopened_store = Store(spark, store.root)
    assert values(reopened_store.summary(), "total_spend") == [1]
    ids = set(values(reopened_store.ad_days(), "id"))
    Load(reopened_store).run(*feeds)
    assert ids <= set(values(reopened_store.ad_days(), "id"))
    totals_df = reopened_store.control_totals()
    assert values(totals_df, *totals_df.columns) == [
        (month, 1, 5, 1, 7, 5, 7, 0) for month in ("2025-01", "2025-02")
    ]


def test_unused_folders_lists_replaced_partitions_and_failed_writes(store):
    load_ads(store, 1, make_raw_row("2025-01-10"), make_raw_row("2025-02-10"))
    load_ads(store, 2, make_raw_row("2025-01-10"))
    assert store.ad_table.unused_folders() == []
    store.ad_table.compact()
    with crash_before_write("ad_days"), pytest.raises(Stop):
        load_ads(store, 3, make_raw_row("2025-03-10"))
    days = [
        Path(folder).name.removeprefix("date_start=")
        for folder in store.ad_table.unused_folders()
    ]
    assert days == ["2025-01-10", "2025-01-10", "2025-03-10"]


def test_strict_load_fails_before_writing_invalid_report(store):
    with pytest.raises(InvalidInputError, match="spend"):
        Load(store, strict=True).run(
            *make_feeds(store, make_raw_row(), make_raw_row(spend="n/a"))
        )
    assert store.control_totals().isEmpty()
    with pytest.raises(InvalidInputError, match="reach"):
        Load(store, strict=True).run(
            *make_feeds(store, make_raw_row(), make_raw_row(reach="n/a"))
        )
    assert values(
        store.control_totals(), "ad_rows", "account_rows", "summary_spend"
    ) == [(1, 0, None)]


def test_quarantined_rows_can_be_repaired_and_loaded(store):
    # The decimal comma is synthetic input meant to fail validation.
    load_ads(store, 1, make_raw_row(spend="12,50"))
    repaired_df = store.quarantine.rows(AD_REPORT).withColumn(
        "spend", F.translate("spend", ",", ".")
    )
    Load(store, strict=True).ads(repaired_df)
    assert values(store.ad_days(), "spend") == [12.5]


def test_empty_load_refreshes_summary_unless_incremental(store):
    load_ads(store, 1, make_raw_row(spend="3"))
    Load(store).run(*make_feeds(store), incremental=True)
    assert store.summary().isEmpty()
    Load(store).run(*make_feeds(store))
    assert values(store.current_summary(date(2025, 1, 31)), "total_spend") == [3]


def test_scheduled_load_filters_by_account_and_quarantines_invalid_input_unless_outside_window(
    spark, store, tmp_path
):
    # The malformed values and the truncated body are synthetic.
    rows = [
        make_raw_row(spend="1"),
        make_raw_row(spend="?"),
        make_raw_row("soon"),
        make_raw_row("2024-01-01", spend="?"),
    ]
    other_account_page = page(
        make_raw_row(ad_id="B"), run_id=2, request_account_id="other"
    )
    pages = [page(*rows), page(body='{"data":[', page=2), other_account_page]
    landing = Landing(spark, tmp_path / "landing")
    landing.land(AD_REPORT, make_df(spark, PAGE_SCHEMA, pages))

    with pytest.raises(InvalidInputError):
        load_landed(store, landing, as_of=date(2025, 1, 17), strict=True)
    result = load_landed(store, landing, as_of=date(2025, 1, 17), account="act")
    assert (result.valid_rows, result.invalid_rows, result.months) == (
        1,
        3,
        ["2025-01"],
    )
    assert values(store.ad_days(), "ad_id", "spend") == [("A", 1)]
    assert values(store.quarantine.rows(AD_REPORT), "pos", "bad_fields") == [
        (1, "spend"),
        (2, "date_start,date_stop"),
    ]
    assert values(store.quarantine.pages(AD_REPORT), "body") == ['{"data":[']
    assert store.quarantine.rows(ACCOUNT_REPORT).isEmpty()


def test_load_ignores_file_modification_times(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr("adtally.functions.dates.utc_now", lambda: at("2025-01-10"))
    landing = Landing(spark, tmp_path / "landing")
    # The truncated body is synthetic.
    landing.land(
        AD_REPORT,
        make_df(
            spark, PAGE_SCHEMA, [page(make_raw_row()), page(body='{"data":[', page=2)]
        ),
    )
    for file in (tmp_path / "landing").rglob("*.json"):
        os.utime(file, (at("2020-01-01").timestamp(),) * 2)
    for as_of in (None, date(2025, 1, 10)):
        result = load_landed(store, landing, as_of=as_of)
        assert (result.valid_rows, result.invalid_rows) == (1, 1)


def test_batch_log_is_idempotent_and_hides_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, tmp_path / "log", {"id": "bigint"})
    with crash_before_write("log"), pytest.raises(Stop):
        log.append(spark.range(5), label=0)
    assert log.read().isEmpty()
    for label, num_rows in ((0, 1), (0, 7), (1, 2)):
        log.append(spark.range(num_rows), label)
    assert values(log.read(), "id") == [0, 0, 1]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("note", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "other")
    assert folder.read_text("note") == "é"
