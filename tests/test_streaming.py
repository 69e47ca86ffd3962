"""Tests that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import itertools
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adtally.operators.reports import AD_REPORT
from adtally.operators.rollups import monthly_summary
from adtally.plans import sql
from adtally.plans.streams import stream_fetch_volume
from adtally.schemas import ACCOUNT_FEED_SCHEMA, AD_FEED_SCHEMA, PAGE_SCHEMA, to_ddl
from adtally.sinks.table import GRAINS
from adtally.sources.landing import Landing
from adtally.sources.replay import replay_feed
from adtally.sources.tables import Tables
from adtally.store.load import Load
from adtally.store.store import Store
from adtally.streaming.champion_alerts import ChampionMonitor
from adtally.streaming.live_reports import (
    CampaignSpend,
    FeedReconciliation,
    FetchVolume,
)
from adtally.streaming.page_archive import PageArchiver
from adtally.streaming.restatements import StoreUpdater
from tests.support import (
    ad_days,
    make_arrow_table,
    assert_same_rows,
    entries,
    make_df,
    assign_positions,
    page,
    make_raw_row,
    rows_written,
    crash_before_write,
    make_stored_row,
    values,
    write_tables,
)


class Inbox:
    """A streaming file source backed by a directory of Parquet feed files."""

    def __init__(self, spark, folder, schema=AD_FEED_SCHEMA):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = itertools.count()
        self.stream = spark.readStream.schema(to_ddl(schema)).parquet(str(folder))

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.schema, assign_positions(*rows)),
            self.folder / f"{next(self.numbers)}.parquet",
        )


@pytest.fixture
def ads(spark, tmp_path):
    return Inbox(spark, tmp_path / "ads")


@pytest.fixture
def accounts(spark, tmp_path):
    return Inbox(spark, tmp_path / "accounts", ACCOUNT_FEED_SCHEMA)


def crash_in_batch(job, before_write, *sources):
    """Fail the job's next micro-batch before the named write, or after all writes if ``before_write`` is ``None``."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        with crash_before_write(before_write) if before_write else nullcontext():
            original_apply(batch_df, batch_id)
        raise InterruptedError("stopped after the last write")

    job.apply = apply_and_crash
    with pytest.raises(
        StreamingQueryException,
        match="stopped before" if before_write else "stopped after",
    ):
        job.catch_up(*sources)


def make_revenue_row(ad_id, revenue, run_id):
    return make_raw_row(
        ad_id=ad_id,
        run_id=run_id,
        spend="2000",
        action_values=entries(("purchase", str(revenue))),
    )


@pytest.mark.parametrize("grain", GRAINS)
def test_campaign_spend_applies_reassignment_and_ignores_stale_rows(
    spark, ads, tmp_path, grain
):
    for campaign_id, run_id, expected in (
        ("c1", 2, "c1"),
        ("c2", 3, "c2"),
        ("c0", 1, "c2"),
    ):
        ads.deliver(make_raw_row(campaign_id=campaign_id, run_id=run_id, spend="5"))
        job = CampaignSpend(spark, tmp_path / "job", grain)
        job.catch_up(ads.stream)
        assert values(job.result(), "campaign_id", "ad_days", "spend") == [
            (expected, 1, 5)
        ]


def test_running_job_updates_result_as_rows_arrive(spark, ads, accounts, tmp_path):
    job = FeedReconciliation(spark, tmp_path / "job")
    query = job.start(ads.stream, accounts.stream, every="100 milliseconds")
    try:
        for source, row, expected_status in (
            (accounts, make_raw_row(impressions="9"), "account_only"),
            (ads, make_raw_row(impressions="4"), "differs"),
            (ads, make_raw_row(impressions="5", ad_id="B", page=2), "equal"),
        ):
            source.deliver(row)
            query.processAllAvailable()
            assert values(job.result(), "status") == [expected_status]
    finally:
        query.stop()


@pytest.mark.parametrize("before_write", ["positions", "hours", None])
def test_retried_batch_is_not_counted_as_redelivery(spark, ads, tmp_path, before_write):
    rows = [make_raw_row(), make_raw_row(ad_id=None, pos=63), make_raw_row(pos=64)]
    ads.deliver(*rows)
    crash_in_batch(FetchVolume(spark, tmp_path / "job"), before_write, ads.stream)
    ads.deliver(*rows[1:])
    restarted_job = FetchVolume(spark, tmp_path / "job")
    restarted_job.catch_up(ads.stream)
    assert values(
        restarted_job.result(), "delivered_rows", "distinct_rows", "invalid_rows"
    ) == [(5, 3, 1)]


@pytest.mark.parametrize("before_write", ["snapshots", "alerts", "champions", None])
def test_alerts_are_emitted_exactly_once(spark, ads, tmp_path, before_write):
    stored_rows = [
        make_stored_row(ad_id=ad_id, spend=2000, purchase_value=20000)
        for ad_id in ("A", "steady")
    ]
    ad_days = Tables(
        spark, write_tables(tmp_path / "tables", stored_ad_days=stored_rows)
    ).ad_days()

    ads.deliver(
        make_revenue_row("A", 0, 1),
        make_revenue_row("B", 12000, 1),
        make_revenue_row("steady", 15000, 1),
    )
    crash_in_batch(
        ChampionMonitor(spark, tmp_path / "job", ad_days), before_write, ads.stream
    )
    ads.deliver(make_revenue_row("A", 13000, 2))
    restarted_job = ChampionMonitor(spark, tmp_path / "job", ad_days)
    restarted_job.catch_up(ads.stream)
    alerts = values(restarted_job.alerts.read(), "batch_number", "ad_id", "change")
    assert alerts == [(0, "A", "lost"), (0, "B", "gained"), (1, "A", "gained")]
    assert values(restarted_job.champions(), "ad_id", "roas") == [
        ("A", 6.5),
        ("B", 6),
        ("steady", 7.5),
    ]


@pytest.mark.parametrize("before_write", ["archive", "quarantine", "seen_pages", None])
def test_pages_are_archived_exactly_once(spark, tmp_path, before_write):
    # The malformed amount and the empty body are synthetic.
    initial_pages = [
        page(make_raw_row(spend="1"), make_raw_row(spend="?")),
        page(body="", page=2),
    ]
    landing = Landing(spark, tmp_path / "landing")
    landing.land(AD_REPORT, make_df(spark, PAGE_SCHEMA, initial_pages))
    crash_in_batch(
        PageArchiver(spark, tmp_path / "job"), before_write, landing.stream(AD_REPORT)
    )

    landing.land(
        AD_REPORT,
        make_df(
            spark,
            PAGE_SCHEMA,
            [
                *initial_pages,
                page(make_raw_row(spend="2"), run_id=0, fetched_at="2020-01-01"),
            ],
        ),
    )
    restarted_job = PageArchiver(spark, tmp_path / "job")
    restarted_job.catch_up(landing.stream(AD_REPORT))
    assert values(restarted_job.archive.read(), "run_id", "spend") == [(0, 2), (1, 1)]
    assert values(
        spark.read.parquet(f"{restarted_job.quarantine.folder}/ad"), "bad_fields"
    ) == ["body", "spend"]


@pytest.mark.parametrize("before_write", ["account_days", "monthly_summary", None])
def test_store_is_consistent_after_crash_recovery(
    spark, ads, accounts, tmp_path, before_write
):
    ads.deliver(make_raw_row(spend="1", run_id=2), make_raw_row(ad_id=None))
    accounts.deliver(make_raw_row(reach="7"))
    crash_in_batch(
        StoreUpdater(Store(spark, tmp_path / "store")),
        before_write,
        ads.stream,
        accounts.stream,
    )

    ads.deliver(
        make_raw_row(spend="100", run_id=1), make_raw_row("2019-06-01", spend="2")
    )
    store = Store(spark, tmp_path / "store")
    StoreUpdater(store).catch_up(ads.stream, accounts.stream)
    assert values(store.summary(), "month_year", "total_spend", "avg_reach") == [
        ("2019-06", 2, 0),
        ("2025-01", 1, 7),
    ]
    assert values(store.quarantine.rows(AD_REPORT), "bad_fields") == ["ad_id"]


@pytest.mark.parametrize("files, copied", [(1, True), (6, True), (6, False)])
def test_replays_table_in_batches_from_copy_or_in_place(spark, tmp_path, files, copied):
    source = Inbox(spark, tmp_path / "ad_feed.parquet")
    for _ in range(files):
        source.deliver(*[make_raw_row()] * (60 // files))
    batch_sizes = []
    stream = replay_feed(
        Tables(spark, tmp_path),
        "ad_feed",
        str(tmp_path / "scratch") if copied else None,
        batches=3,
    )
    writer = stream.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    ).trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).start().awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes), (tmp_path / "scratch").exists()) == (
        3,
        60,
        copied,
    )


@pytest.mark.parametrize("before_write", ["campaign_days", "snapshots", None])
def test_retried_batch_updates_campaign_spend_exactly_once(
    spark, ads, tmp_path, before_write
):
    ads.deliver(make_raw_row(spend="5"), make_raw_row(ad_id="B", spend="1"))
    CampaignSpend(spark, tmp_path / "job").catch_up(ads.stream)
    ads.deliver(make_raw_row(spend="7", run_id=2))
    crash_in_batch(CampaignSpend(spark, tmp_path / "job"), before_write, ads.stream)
    restarted_job = CampaignSpend(spark, tmp_path / "job")
    restarted_job.catch_up(ads.stream)
    assert values(restarted_job.result(), "campaign_id", "ad_days", "spend") == [
        (None, 2, 8)
    ]


@pytest.mark.parametrize(
    "make_job, feeds, tables",
    [
        (CampaignSpend, 1, ["snapshots", "campaign_days"]),
        (FeedReconciliation, 2, ["snapshots", "run_days"]),
        (
            lambda spark, path: ChampionMonitor(spark, path, ad_days(spark, [])),
            1,
            ["snapshots", "alerts", "champions"],
        ),
        (
            lambda spark, path: StoreUpdater(Store(spark, path)),
            2,
            ["ad_days", "monthly_summary"],
        ),
    ],
)
def test_single_row_update_to_large_state_writes_one_row_per_table(
    spark, ads, accounts, tmp_path, make_job, feeds, tables
):
    job = make_job(spark, tmp_path / "job")
    sources = (ads.stream, accounts.stream)[:feeds]
    ads.deliver(
        *(
            {**make_revenue_row(str(i), 20000, i), "campaign_id": str(i)}
            for i in range(2000)
        )
    )
    job.catch_up(*sources)
    ads.deliver({**make_revenue_row("7", 0, 7), "campaign_id": "7", "page": 2})
    with rows_written(tmp_path / "job") as row_counts:
        job.catch_up(*sources)
    assert row_counts == dict.fromkeys(tables, 1)


def test_incremental_summary_matches_full_refresh_even_after_external_write(
    spark, ads, accounts, tmp_path
):
    store = Store(spark, tmp_path / "store")
    updater = StoreUpdater(store)
    ctr_fields = {"impressions": "10", "outbound_clicks_ctr": entries(("x", "2"))}
    for run_id, revenue, extra_fields in (
        (1, 20000, ctr_fields),
        (2, 100, {"impressions": "10"}),
        (3, 30000, {}),
    ):
        if run_id == 3:
            Load(Store(spark, store.root)).ads(
                make_df(
                    spark,
                    AD_FEED_SCHEMA,
                    assign_positions(make_revenue_row("other", 5, 1)),
                )
            )
        ads.deliver({**make_revenue_row("A", revenue, run_id), **extra_fields})
        updater.catch_up(ads.stream, accounts.stream)
        expected = monthly_summary(store.ad_days(), store.account_days()).collect()
        assert_same_rows(store.summary().drop("id", "updated_at").collect(), expected)
