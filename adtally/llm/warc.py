"""Archive pages as WARC 1.1 files with an index, and read selected records back by their byte ranges.

Every record is a separate gzip member, and the index holds its file, offset, length, URL and payload digest.
Readers never scan an archive: they filter the index, sort the selected records by position, and coalesce nearby
records into one range read. Executors access the files through ``pyarrow.fs``, so the folder must be on a local or
shared disk, HDFS or an object store that it supports.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.files import Folder
from adtally.llm.batches import slice_by_size
from adtally.llm.tables import compute_num_tasks
from adtally.operators.lookup import join_lookup
from adtally.workspace import scratch_folder, stored

GZIP_WBITS = 31
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_SAFE_CHARS = "%!#$&'()*+,/:;=?@[]"

# The largest gap between records fetched in one read, and the payload size a task holds in memory at once.
MAX_GAP_BYTES = 64 * 1024
PAYLOAD_BATCH_BYTES = 4_000_000

# Files are split into stripes of STRIPE_BYTES and distributed to tasks that each read about TASK_PAYLOAD_BYTES.
STRIPE_BYTES = 2_000_000
TASK_PAYLOAD_BYTES = 128_000_000

INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "file string, offset long, length long"
)
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


class RecordSpan(NamedTuple):
    """The file and byte range of a record."""

    file: str
    offset: int
    length: int


class WarcArchive:
    """A folder with WARC files in ``records`` and their Parquet index in ``index``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder).absolute()

    def index(self) -> DataFrame:
        """Return the index, with one row per record."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        date: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = 64_000_000,
    ) -> WarcArchive:
        """Write a record for each row of ``page_id``, ``url`` and ``html``, into a folder that has no index yet.

        The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the ``response`` record and
        the others become ``revisit`` records. Null ids sort last, ties go to the smallest URL, and among these
        duplicates, rows that match in all three columns produce a single record. A null URL is written as
        ``about:blank``. Other columns are ignored, and empty input produces an empty index.

        A file is complete before its index rows exist, and each task attempt uses unique file names. A lost
        executor can therefore leave an orphaned file, but never a broken index entry.
        """
        payload = F.expr("nvl(binary(html), X'')")
        pages = pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("payload"),
        )
        pages = pages.selectExpr(
            "*",
            "bigint(length(payload)) AS payload_bytes",
            "unhex(sha1(payload)) AS digest",
        )
        captured = (
            (date or datetime.now(timezone.utc))
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        Folder(self.spark, f"{self.folder}/records").create()
        with scratch_folder(self.spark) as scratch_dir:
            records = _deduplicate_payloads(pages, min_revisit_bytes, scratch_dir)
            write_partition = partial(
                _write_files, f"{self.folder}/records", captured, file_bytes
            )
            records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
                f"{self.folder}/index"
            )
        return self

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Read the records whose index rows match ``predicate``, resolving revisits to their full ``payload``.

        Every column except the URL comes from the WARC files. A payload digest mismatch fails the job.
        """
        index = self.index()
        selected = index.where(predicate)
        # Index rows are small, so Spark's default partitioning would give each task far too many of them.
        num_tasks = compute_num_tasks(
            index,
            selected.agg(F.sum("payload_bytes")).first()[0] or 0,
            TASK_PAYLOAD_BYTES,
        )
        responses = index.where("record_type = 'response'").groupBy("payload_digest")
        originals = responses.agg(
            F.min(F.struct(*RecordSpan._fields)).alias("original")
        )
        revisits = join_lookup(
            selected.where("record_type = 'revisit'"), originals, "payload_digest"
        )
        return (
            revisits.unionByName(
                selected.where("record_type = 'response'"), allowMissingColumns=True
            )
            .select(
                "url",
                "payload_bytes",
                F.struct(*RecordSpan._fields).alias("own"),
                "original",
            )
            .repartition(
                num_tasks, "own.file", F.expr(f"own.offset DIV {STRIPE_BYTES}")
            )
            .sortWithinPartitions("own")
            .mapInArrow(partial(_read_records, f"{self.folder}/records"), RECORD_SCHEMA)
        )


def coalesce_spans(spans: set[RecordSpan]) -> Iterator[list[RecordSpan]]:
    """Sort spans and group those that are close enough to fetch in one range read."""
    group: list[RecordSpan] = []
    for span in sorted(spans):
        if group and (
            span.file != group[-1].file
            or span.offset - group[-1].offset - group[-1].length > MAX_GAP_BYTES
        ):
            yield group
            group = []
        group.append(span)
    if group:
        yield group


def _deduplicate_payloads(
    pages: DataFrame, min_bytes: int, scratch_dir: str
) -> DataFrame:
    """Replace each revisit's payload with a reference to its ``original``. Only duplicate digests are joined."""
    page_key = F.expr(
        "named_struct('no_id', page_id IS NULL, 'page_id', page_id, 'url', url)"
    )
    by_digest = pages.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min(page_key).alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    duplicates = stored(duplicates.drop("copies"), scratch_dir)

    is_original = page_key == F.col("original")
    updates = {
        "payload": F.when(is_original, F.col("payload")),
        "original": F.when(~is_original, F.col("original")),
    }
    deduplicated = pages.join(duplicates, "digest").withColumns(updates).distinct()
    return deduplicated.unionByName(
        pages.join(duplicates, "digest", "left_anti"), allowMissingColumns=True
    )


def _to_record_batch(rows: list[dict], schema_ddl: str) -> pa.RecordBatch:
    arrow_types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = (column.split() for column in schema_ddl.split(", "))
    return pa.RecordBatch.from_pylist(
        rows, pa.schema([(name, arrow_types[type_name]) for name, type_name in fields])
    )


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop folder URI to an Arrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=URI_SAFE_CHARS)


def _record_id(page: dict, digest: str, captured: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest, captured))).urn}>"


def _build_record(page: dict, captured: str) -> tuple[dict, bytes]:
    """Build a page's index entry, without its file and byte range, and its compressed WARC record."""
    original = page["original"]
    digest = _base32(page["digest"])
    block = HTTP_HEADER_TEMPLATE.format(page["payload_bytes"]).encode() + (
        page["payload"] or b""
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, captured),
        "WARC-Date": captured,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, captured),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": captured,
            "Refers-To-Page-ID": original["page_id"],
        }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    entry = {name: page[name] for name in ("page_id", "url", "payload_bytes")} | {
        "payload_digest": digest
    }
    entry |= {
        "record_type": headers["WARC-Type"],
        "refers_to": headers.get("Refers-To-Page-ID"),
    }
    return entry, zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n", 3, GZIP_WBITS
    )


def _write_files(
    folder: str, captured: str, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(
            batch["payload_bytes"].to_numpy(), PAYLOAD_BATCH_BYTES
        )
    )
    records = (
        _build_record(page, captured) for chunk in chunks for page in chunk.to_pylist()
    )
    record = next(records, None)
    while record:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        entries = []
        offset = 0
        with filesystem.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as file:
            while record and offset < limit:
                entry, gzip_member = record
                file.write(gzip_member)
                entries.append(
                    entry | RecordSpan(file_name, offset, len(gzip_member))._asdict()
                )
                record, offset = next(records, None), offset + len(gzip_member)
        yield _to_record_batch(entries, INDEX_SCHEMA)


def _fetch_records(
    folder: str, spans: set[RecordSpan]
) -> Iterator[tuple[RecordSpan, tuple[dict, bytes]]]:
    """Yield each span with the WARC headers and payload of its record."""
    filesystem, path = _resolve_filesystem(folder)
    for file_name, file_spans in groupby(sorted(spans), attrgetter("file")):
        with filesystem.open_input_file(f"{path}/{file_name}") as file:
            for group in coalesce_spans(set(file_spans)):
                start = group[0].offset
                data = memoryview(
                    file.read_at(group[-1].offset + group[-1].length - start, start)
                )
                for span in group:
                    record = zlib.decompress(
                        data[span.offset - start :][: span.length], GZIP_WBITS
                    )
                    header_bytes, _, block = record.partition(b"\r\n\r\n")
                    headers = dict(
                        line.split(": ", 1)
                        for line in header_bytes.decode().split("\r\n")[1:]
                    )
                    yield span, (
                        headers,
                        block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[
                            2
                        ],
                    )


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["payload_bytes"].to_numpy(), PAYLOAD_BATCH_BYTES
        ):
            entries = batch[row_slice].to_pylist()
            spans = [
                (
                    RecordSpan(**entry["own"]),
                    RecordSpan(**(entry["original"] or entry["own"])),
                )
                for entry in entries
            ]
            records = dict(
                _fetch_records(folder, {span for pair in spans for span in pair})
            )
            pages = [
                _parse_page(e["url"], records[header_span][0], records[payload_span][1])
                for e, (header_span, payload_span) in zip(entries, spans)
            ]
            yield _to_record_batch(pages, RECORD_SCHEMA)


def _parse_page(url: str | None, headers: dict, payload: bytes) -> dict:
    digest = _base32(hashlib.sha1(payload).digest())
    if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} does not match its digest"
        )
    ids = {
        "page_id": headers.get("Page-ID"),
        "refers_to": headers.get("Refers-To-Page-ID"),
    }
    page = {
        "url": url,
        "record_type": headers["WARC-Type"],
        "payload_digest": digest,
        "payload": payload,
    }
    return page | {name: int(value) for name, value in ids.items() if value}
