"""Fetch report pages from the ad platform for many accounts in parallel, within its rate limit."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import partial
from http.client import HTTPException
from itertools import count, groupby
from time import sleep
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import DEFAULT_DAYS_BACK, utc_date
from adtally.operators.reports import REPORTS, Report
from adtally.schemas import PAGE_SCHEMA, to_ddl
from adtally.sources.landing import Landing
from adtally.workspace import run_concurrently, small_batches, stored

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks buffer pages as Python objects up to either limit. A single emoji can quadruple a Python string's memory use.
MAX_BUFFERED_PAGES = 32
MAX_BUFFERED_TEXT_SIZE = 256 * 1024

# Fetch output: one row per page received, plus an end marker row with a null page after each report.
RESPONSE_SCHEMA = {
    **PAGE_SCHEMA,
    "report": "string",
    "readable": "boolean",
    "complete": "boolean",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "boolean": pa.bool_(),
}


@dataclass(frozen=True)
class ReportRequest:
    """A request for one account's daily ``ad`` or ``account`` level report, from ``since`` through ``until``."""

    account: str
    level: str
    fields: tuple[str, ...]
    since: date
    until: date


class PlatformError(Exception):
    """Raised when the platform returns an error or no usable response (``code`` 0)."""

    def __init__(self, code: int, message: str, retry_after: float = 0.0):
        super().__init__(message)
        self.code = code
        self.retry_after = retry_after

    @property
    def is_passing(self) -> bool:
        """Whether the error is transient, so a retry may succeed."""
        return self.code in (0, 429) or self.code >= 500


class PageResponse(NamedTuple):
    """A page's JSON ``body``, the ``cursor`` for the next page, and the fetch time if the platform provides one."""

    body: str | None
    cursor: str | None = None
    fetched_at: datetime | None = None


class PlatformClient(Protocol):
    """A client for the ad platform, used on the executors."""

    def page(self, request: ReportRequest, cursor: str | None) -> PageResponse:
        """Fetch the page at ``cursor``, or the first page if it is None."""


def build_response(rows: list[dict], cursor: str | None) -> PageResponse:
    """Serialize rows as a page in the landing format. A page without a cursor is the last one."""
    return PageResponse(
        json.dumps(
            {"data": rows, "has_next": cursor is not None}, separators=(",", ":")
        ),
        cursor,
    )


@dataclass(frozen=True)
class HttpPlatform:
    """HTTP client for the insights endpoint, ``<base_url>/<account>/insights``, with cursor pagination."""

    base_url: str
    token: str = field(repr=False)
    page_size: int = 500
    timeout: float = 120.0

    def page(self, request: ReportRequest, cursor: str | None) -> PageResponse:
        """Fetch the page at ``cursor``, or the first page. JSON floats are kept as strings to preserve precision."""
        query = {
            "level": request.level,
            "fields": ",".join(request.fields),
            "time_range": json.dumps(
                {"since": str(request.since), "until": str(request.until)}
            ),
            "time_increment": 1,
            "limit": self.page_size,
        }
        if "actions" in request.fields:
            query["action_breakdowns"] = "action_type"
        if cursor:
            query["after"] = cursor
        url = f"{self.base_url.rstrip('/')}/{quote(request.account, safe='')}/insights?{urlencode(query)}"
        http_request = Request(url)
        http_request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with urlopen(http_request, timeout=self.timeout) as response:
                payload = json.load(response, parse_float=str)
            paging = payload.get("paging", {})
            return build_response(
                payload["data"],
                paging["cursors"]["after"] if paging.get("next") else None,
            )
        except HTTPError as error:
            delay = error.headers.get("Retry-After", "")
            raise PlatformError(
                error.code, error.reason, float(delay) if delay.isdigit() else 0.0
            ) from error
        except (OSError, HTTPException, ValueError, KeyError) as error:
            raise PlatformError(0, f"no usable answer: {error!r}") from error


@dataclass(frozen=True)
class RateLimit:
    """Concurrency, throttling and retry settings for platform requests.

    At most ``connections`` tasks send requests at once, each waiting ``pause`` seconds between requests.
    Transient failures are retried up to ``retries`` times with exponential backoff.
    """

    connections: int = 8
    pause: float = 0.3
    retries: int = 5
    first_backoff: float = 2.0


@dataclass(frozen=True)
class FetchResult:
    """The responses from one :func:`fetch_reports` call, with schema :data:`RESPONSE_SCHEMA`."""

    received: DataFrame

    def outcomes(self) -> DataFrame:
        """Return each run's ``outcome`` (``ok``, ``ads_failed`` or ``account_failed``) and readable page count."""
        return self.received.groupBy("run_id", "request_account_id").agg(
            F.expr(
                "array('ads_failed', 'account_failed', 'ok')[count_if(complete)] AS outcome"
            ),
            F.expr("count_if(readable) AS pages_read"),
        )

    def failures(self) -> DataFrame:
        """Return the outcomes of runs that did not fetch both reports completely."""
        return self.outcomes().where("outcome != 'ok'")

    def pages(self, report: Report, complete: bool = True) -> DataFrame:
        """Return the pages of complete reports of the given type, or of incomplete ones if ``complete`` is false."""
        report_df = self.received.where(F.col("report") == report.name)
        run_ids_df = report_df.where(F.col("complete") == complete).select("run_id")
        return (
            report_df.where("page IS NOT NULL")
            .join(run_ids_df, "run_id", "left_semi")
            .select(*PAGE_SCHEMA)
        )


def fetch_reports(
    runs: DataFrame,
    connect: Callable[[dict], PlatformClient],
    landing: Landing,
    limit: RateLimit = RateLimit(),
    recorded: DataFrame | None = None,
) -> FetchResult:
    """Fetch each run's ad report and, if it is complete, its account report. Write all responses to ``landing``.

    ``runs`` has a unique ``run_id``, ``request_account_id``, ``started_at`` and ``days_back`` (null means 7).
    ``connect`` builds a client from a run's row, whose other columns can hold the account's connection settings.
    Runs are partitioned across connections by id, so a large account is best split into several runs. A failed
    run does not block the others. A lost task leaves no partial output and is safe to retry.

    ``recorded`` holds previously fetched pages with their ``report`` name, for clients that replay them. Each run's
    row then gets a ``recorded`` iterator over its own pages in request order, so they are never all in memory.
    """
    since = F.expr(
        f"until - greatest(-1, least(nvl(days_back, {DEFAULT_DAYS_BACK}), unix_date(until)))"
    )
    requests_df = runs.withColumn("until", utc_date("started_at")).withColumn(
        "since", since
    )
    fetch = partial(
        _fetch_runs,
        connect,
        limit,
        {report.name: tuple(report.raw) for report in REPORTS},
    )
    with small_batches(runs.sparkSession):
        responses_df = stored(
            _partition_runs(requests_df, recorded, limit.connections).mapInArrow(
                fetch, to_ddl(RESPONSE_SCHEMA)
            )
        )

    def land_pages(report: Report) -> None:
        landing.land(
            report,
            responses_df.where(F.col("report") == report.name).where(
                "page IS NOT NULL"
            ),
        )

    run_concurrently(
        runs.sparkSession, *(partial(land_pages, report) for report in REPORTS)
    )
    return FetchResult(responses_df)


def iter_report_pages(
    client: PlatformClient, request: ReportRequest, limit: RateLimit
) -> Iterator[dict]:
    """Yield a report's pages while ``has_next`` is true, followed by an end marker.

    The marker's ``complete`` is true only if the last page has ``has_next`` set to false. A persistent
    error is yielded as an error page. A request that never gets a usable response yields no page.
    """
    cursor = None
    started_at = datetime.now(timezone.utc)
    for page_number in count(1):
        response = _fetch_page_with_retries(client, request, cursor, limit)
        readable, has_next = _parse_page_metadata(response and response.body)
        if response:
            cursor = response.cursor
            fetched_at = response.fetched_at or started_at
            yield {
                "page": page_number,
                "body": response.body,
                "fetched_at": fetched_at,
                "readable": readable,
            }
        if has_next is not True:
            yield {"complete": has_next is False}
            return


def _fetch_page_with_retries(
    client: PlatformClient, request: ReportRequest, cursor: str | None, limit: RateLimit
) -> PageResponse | None:
    for attempt in count():
        sleep(limit.pause)
        try:
            return client.page(request, cursor)
        except PlatformError as error:
            if not error.is_passing or attempt == limit.retries:
                return (
                    PageResponse(
                        json.dumps(
                            {"error": {"code": error.code, "message": str(error)}}
                        )
                    )
                    if error.code
                    else None
                )
            sleep(max(error.retry_after, limit.first_backoff * 2**attempt))


def _parse_page_metadata(body: str | None) -> tuple[bool, object]:
    """Return whether a body is a readable page and, if so, its ``has_next``. ``int`` rejects NaN as invalid JSON."""
    try:
        page = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return False, None
    readable = isinstance(page, dict) and isinstance(page.get("data"), list)
    return readable, page.get("has_next") if readable else None


def _partition_runs(
    requests_df: DataFrame, recorded: DataFrame | None, num_partitions: int
) -> DataFrame:
    """Repartition runs by id, with each run followed by one row per recorded page."""
    if recorded is None:
        return requests_df.repartition(num_partitions, "run_id")
    pages_df = recorded.select(
        "run_id", F.struct("report", "page", "fetched_at", "body").alias("recorded")
    )
    report_order = F.array_position(
        F.lit([report.name for report in REPORTS]), F.col("recorded.report")
    )
    combined_df = requests_df.unionByName(
        pages_df, allowMissingColumns=True
    ).repartition(num_partitions, "run_id")
    return combined_df.sortWithinPartitions(
        "run_id", F.col("recorded").isNotNull(), report_order, "recorded.page"
    )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch, in order, into slices that fit the buffer limits or contain a single row."""
    if len(batch) <= 1 or (
        len(batch) <= MAX_BUFFERED_PAGES and batch.nbytes <= MAX_BUFFERED_TEXT_SIZE
    ):
        yield batch
    else:
        yield from _slice_batch(batch[: len(batch) // 2])
        yield from _slice_batch(batch[len(batch) // 2 :])


def _chunk_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Group response rows into chunks, in order, yielding each chunk as soon as it reaches a buffer limit."""
    chunk, text_size = [], 0
    for row in rows:
        chunk.append(row)
        text_size += len(row.get("body") or "")
        if len(chunk) == MAX_BUFFERED_PAGES or text_size >= MAX_BUFFERED_TEXT_SIZE:
            yield chunk
            chunk, text_size = [], 0
    if chunk:
        yield chunk


def _iter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the runs in one :func:`_partition_runs` partition, converting rows to Python objects slice by slice."""
    slices = (batch_slice for batch in batches for batch_slice in _slice_batch(batch))
    for _, rows in groupby(
        (row for batch_slice in slices for row in batch_slice.to_pylist()),
        lambda row: row["run_id"],
    ):
        for row in rows:
            if "recorded" not in row:
                yield row
            elif row["recorded"] is None:
                yield {
                    **row,
                    "recorded": (
                        page_row["recorded"]
                        for page_row in rows
                        if page_row["recorded"]
                    ),
                }


def _fetch_runs(
    connect: Callable[[dict], PlatformClient],
    limit: RateLimit,
    fields: dict[str, tuple],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch one partition's runs, yielding small batches of pages to avoid holding a whole report in memory."""

    def fetch_run_rows(run: dict) -> Iterator[dict]:
        client = connect(run)
        account = run["request_account_id"]
        for level, field_names in fields.items():
            for row in iter_report_pages(
                client,
                ReportRequest(account, level, field_names, run["since"], run["until"]),
                limit,
            ):
                yield {
                    "run_id": run["run_id"],
                    "request_account_id": account,
                    "report": level,
                    **row,
                }
                if row.get("complete") is False:
                    return

    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in RESPONSE_SCHEMA.items()
    )
    rows = (row for run in _iter_runs(batches) for row in fetch_run_rows(run))
    for chunk in _chunk_rows(rows):
        yield pa.RecordBatch.from_pylist(chunk, schema)
