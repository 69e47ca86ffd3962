"""Tests for WARC round trips, file validity without the index, and byte-range reads. The pages are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from adtally.llm import queries, statements
from adtally.llm.warc import MAX_GAP_BYTES, WarcArchive, RecordSpan, coalesce_spans
from tests.llm.corpus import (
    generate_text,
    run_statement,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, at, values

PAGES = [
    (5, "https://a.example/copy", "<p>é</p>"),
    (3, "https://a.example/ü?q=1 2", "<p>é</p>"),
    (None, "https://a.example/no-id", "<p>é</p>"),
    (1, None, None),
    (2, "https://a.example/\r\nWARC-Type: forged", ""),
    (4, "https://b.example/", "\r\n\r\nWARC/1.1\r\n\x00\r\n\r\n"),
    (6, "https://b.example/long", generate_text(1, 2_000) * 500),
    *(
        (page_id, f"https://c.example/{page_id}", generate_text(page_id, 50))
        for page_id in range(10, 60)
    ),
]


def pages(spark, rows):
    return table(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "first crawl"
    pages_df = with_conflicting_columns(
        pages(spark, PAGES + PAGES[:2]), "payload", "digest", "offset"
    )
    WarcArchive(spark, str(path)).write(pages_df, at("2025-01-02"), file_bytes=5_000)
    return path


def scan(path: Path):
    """Yield (headers, payload) for each record, reading the file sequentially like a standard WARC reader."""
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = dict(
                line.decode("ascii").rstrip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            block = stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"
            yield headers, block.split(b"\r\n\r\n", 1)[1]


def test_pages_round_trip_with_duplicates_as_revisits_of_lowest_id(spark, folder):
    original_ids = {5: 3, None: 3, 2: 1}
    expected = [
        (
            page_id,
            url,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            (html or "").encode(),
        )
        for page_id, url, html in PAGES
    ]
    assert_same_rows(
        WarcArchive(spark, str(folder)).read().drop("payload_digest").collect(),
        expected,
    )


def test_warc_files_are_valid_without_index(folder):
    files = list(folder.glob("records/*.warc.gz"))
    records = {
        headers["WARC-Record-ID"]: (headers, payload)
        for path in files
        for headers, payload in scan(path)
    }
    assert len(files) > 3 and len(records) == len(PAGES)
    for headers, payload in records.values():
        if headers["WARC-Type"] == "revisit":
            assert payload == b""
            original_headers, payload = records[headers["WARC-Refers-To"]]
            assert original_headers["WARC-Type"] == "response"
            assert (
                original_headers["WARC-Target-URI"]
                == headers["WARC-Refers-To-Target-URI"]
            )
        assert (
            headers["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert headers["WARC-Date"] == "2025-01-02T00:00:00Z"


def test_reads_only_selected_ranges_and_detects_corruption_in_them(spark, tmp_path):
    rows = [
        (1, "u", "first"),
        (2, "u", "other"),
        (3, "u", "first"),
        (4, "u", "ab"),
        (5, "u", "ab"),
    ]
    archive = WarcArchive(spark, str(tmp_path)).write(
        pages(spark, rows), min_revisit_bytes=3
    )
    assert values(
        archive.index().where("record_type = 'revisit'"), "page_id", "refers_to"
    ) == [(3, 1)]

    # Simulate corruption by zeroing out one record.
    entry = archive.index().where("page_id = 2").first()
    with open(tmp_path / "records" / entry.file, "r+b") as file:
        file.seek(entry.offset)
        file.write(bytes(entry.length))
    assert values(archive.read("page_id IN (3, 5)"), "page_id", "payload") == [
        (3, b"first"),
        (5, b"ab"),
    ]
    with pytest.raises(PythonException, match="decompressing"):
        archive.read("page_id = 2").collect()


def test_empty_input_creates_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path)).write(pages(spark, []))
    assert archive.read().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(pages(spark, PAGES[:1]))


def test_coalesces_nearby_spans_in_same_file():
    spans = [
        RecordSpan("a", 0, 10),
        RecordSpan("a", 10 + MAX_GAP_BYTES, 5),
        RecordSpan("a", 16 + 2 * MAX_GAP_BYTES, 5),
        RecordSpan("b", 0, 5),
    ]
    assert list(coalesce_spans(set(spans))) == [spans[:2], spans[2:3], spans[3:]]


def test_query_matches_reference_sql(spark, data_dirs):
    expected = run_statement(data_dirs["sf0.01"], statements.ARCHIVE_RECORDS_SQL)
    assert_same_rows(
        queries.archived_pages(spark, data_dirs["sf0.01"]).collect(), expected
    )
