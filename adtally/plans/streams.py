"""Queries that replay the exported feeds through a streaming job and return its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.reports import AD_REPORT
from adtally.plans import BULK_GRAIN
from adtally.plans.loads import create_store
from adtally.sources.landing import Landing
from adtally.sources.replay import DEFAULT_BATCHES, replay_feed, replay_pages
from adtally.sources.tables import Tables
from adtally.streaming.champion_alerts import ChampionMonitor
from adtally.streaming.job import LiveReport, StreamJob
from adtally.streaming.live_reports import (
    CampaignSpend,
    FeedReconciliation,
    FetchVolume,
)
from adtally.streaming.page_archive import PageArchiver
from adtally.streaming.restatements import StoreUpdater
from adtally.workspace import scratch_folder, run_concurrently, new_work_folder


def _replay[Job: StreamJob](
    job_factory: Callable[[], Job], tables: Tables, feeds: list[str], batches: int
) -> Job:
    """Create a job and stage its feeds concurrently, then process all available input."""
    with scratch_folder(tables.spark) as scratch_dir:
        replay_tasks = (
            partial(replay_feed, tables, feed, scratch_dir, batches) for feed in feeds
        )
        job, *streams = run_concurrently(tables.spark, job_factory, *replay_tasks)
        job.catch_up(*streams)
    return job


def _run_live_report(
    kind: type[LiveReport], tables: Tables, feeds: list[str], batches: int
) -> DataFrame:
    work_dir = new_work_folder(tables.spark, "live-report")
    return _replay(
        lambda: kind(tables.spark, work_dir, BULK_GRAIN), tables, feeds, batches
    ).result()


def stream_restatements(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream both feeds into a store, applying restatements of any age, and return the final summary."""
    tables = Tables(spark, data_dir)
    roster = tables.roster()
    feeds = ["ad_feed", "account_feed"]
    updater = _replay(
        lambda: StoreUpdater(create_store(tables, roster), roster),
        tables,
        feeds,
        batches,
    )
    return updater.store.summary().drop("id", "updated_at")


def stream_page_ingest(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream ad report pages from a landing zone into a typed archive, and return the archive."""
    archiver = PageArchiver(spark, new_work_folder(spark, "page-archive"), BULK_GRAIN)
    with scratch_folder(spark) as scratch_dir:
        pages_df = Tables(spark, data_dir).read("ad_pages")
        archiver.catch_up(
            replay_pages(pages_df, AD_REPORT, Landing(spark, scratch_dir), batches)
        )
    return archiver.archive.read()


def stream_champion_status(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Apply the ad stream on top of the stored facts, log champion status changes, and return the champions."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_folder(spark, "champion-watch")
    monitor = _replay(
        lambda: ChampionMonitor(spark, work_dir, tables.ad_days(), BULK_GRAIN),
        tables,
        ["ad_feed"],
        batches,
    )
    return monitor.champions()


def stream_campaign_spend(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Compute daily spend and ROAS per campaign from a stream of restated snapshots, without double counting."""
    return _run_live_report(
        CampaignSpend, Tables(spark, data_dir), ["ad_feed"], batches
    )


def stream_feed_reconciliation(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Reconcile the two report streams per run, comparing account impressions with summed ad impressions."""
    return _run_live_report(
        FeedReconciliation,
        Tables(spark, data_dir),
        ["ad_feed", "account_feed"],
        batches,
    )


def stream_fetch_volume(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Compute hourly ad feed metrics: delivered, distinct and invalid row counts, and fetch lookback."""
    return _run_live_report(FetchVolume, Tables(spark, data_dir), ["ad_feed"], batches)
