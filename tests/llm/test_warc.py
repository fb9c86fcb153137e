"""Tests for WARC archives: lossless round trips and compatibility with an independent reader."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import PythonException

from rowfold.errors import GuardError
from rowfold.llm import queries, warc
from rowfold.llm.warc import WarcArchive, coalesce_ranges
from tests.llm.texts import make_df, generate_words, text_of, with_conflicting_columns
from tests.results import assert_same_rows, collect_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (5, "http://a.example/copy", "<p>é😀</p>"),
    (0, "http://a.example/first", "<p>é😀</p>"),
    (0, "http://a.example/first", "<p>é😀</p>"),
    (5, "http://a.example/copy", "<p>é😀</p>"),
    (None, "http://a.example/no-id", "<p>é😀</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.example/ü \r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "http://a.example/long", text_of(generate_words(1, 200_000))),
]


def expected_record_metadata(pages):
    """Yield the expected WARC record metadata for each page."""
    min_id_by_html = {}
    for page_id, _, html in sorted(
        (p for p in pages if p[0] is not None), key=lambda p: p[0]
    ):
        min_id_by_html.setdefault(html or "", page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = page_id not in (None, min_id_by_html[html or ""])
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": min_id_by_html[html or ""] if is_revisit else None,
        }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_archive = WarcArchive(
        spark, str(tmp_path_factory.mktemp("web archive")), file_bytes=700
    )
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, PAGES_SCHEMA).coalesce(2), "payload content file original"
    )
    warc_archive.write(pages_df, captured_at=datetime(2026, 1, 2, tzinfo=UTC))
    return warc_archive


def test_records_and_index_have_expected_metadata(archive):
    columns = list(next(expected_record_metadata(PAGES)))
    assert_same_rows(
        collect_rows(archive.index().select(*columns)), expected_record_metadata(PAGES)
    )
    assert_same_rows(
        collect_rows(archive.read(archive.index()).select(*columns)),
        expected_record_metadata(PAGES),
    )


@pytest.mark.parametrize("chosen", ["true", "page_id IN (3, 5)"])
def test_pages_round_trip_even_when_referenced_responses_are_filtered_out(
    archive, chosen
):
    expected_df = (
        make_df(archive.spark, PAGES, PAGES_SCHEMA).fillna({"html": ""}).filter(chosen)
    )
    assert_same_rows(
        collect_rows(archive.read_pages(archive.index().filter(chosen))),
        collect_rows(expected_df),
    )


def test_files_can_be_read_sequentially_without_index(archive):
    records = []
    for name in {row["file"] for row in collect_rows(archive.index())}:
        with gzip.open(f"{archive.folder}/warc/{name}") as file:
            while version := file.readline():
                headers = BytesHeaderParser().parsebytes(
                    b"".join(iter(file.readline, b"\r\n"))
                )
                assert file.read(int(headers["Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                records.append(headers)
    response_ids = {
        headers["WARC-Record-ID"]
        for headers in records
        if headers["WARC-Type"] == "response"
    }
    referenced_ids = {
        headers["WARC-Refers-To"]
        for headers in records
        if headers["WARC-Type"] == "revisit"
    }
    assert (
        len(records) == len(PAGES)
        and len(referenced_ids) == 2
        and referenced_ids < response_ids
    )
    assert {headers["WARC-Date"] for headers in records} == {"2026-01-02T00:00:00Z"}
    assert all(len(headers.get_all("WARC-Type")) == 1 for headers in records)


def test_coalesce_ranges_respects_gap_and_read_size_limits():
    spans = [(0, 10), (10, 20), (25, 30), (50, 60), (50, 60), (60, 90), (90, 200)]
    groups = coalesce_ranges(spans, largest_gap=5, largest_read=45)
    assert list(groups) == [spans[:3], spans[3:5], spans[5:6], spans[6:]]


def test_small_payloads_are_not_deduplicated_and_corruption_is_isolated(
    spark, tmp_path
):
    archive = WarcArchive(spark, str(tmp_path))
    index_df = archive.write(
        make_df(spark, PAGES[:2], PAGES_SCHEMA).coalesce(1), revisit_from=100
    )
    corrupt_record, valid_record = collect_rows(index_df.orderBy("page_id"))
    assert corrupt_record["record_type"] == valid_record["record_type"] == "response"
    with open(tmp_path / "warc" / corrupt_record["file"], "r+b") as file:
        file.seek(corrupt_record["offset"] + 40)
        file.write(b"corrupted on purpose")
    assert (
        archive.read(index_df.filter("page_id = 5")).first().payload
        == PAGES[0][2].encode()
    )
    with pytest.raises(PythonException):
        archive.read(index_df).collect()


def test_retry_after_partial_write_creates_no_duplicates(spark, tmp_path, monkeypatch):
    def write_then_fail(*args, write_file=warc._write_file):
        write_file(*args)
        raise OSError("made to fail")

    archive = WarcArchive(spark, str(tmp_path), file_bytes=700)
    pages_df = make_df(spark, PAGES[:-1], PAGES_SCHEMA).coalesce(1)
    captured_at = datetime(2026, 1, 2, tzinfo=UTC)
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="made to fail"
    ):
        patch.setattr(warc, "_write_file", write_then_fail)
        archive.write(pages_df, captured_at=captured_at)
    assert len(list(tmp_path.glob("warc/*"))) == 1

    index_rows = collect_rows(archive.write(pages_df, captured_at=captured_at))
    assert len(index_rows) == len(PAGES) - 1
    assert {row["file"] for row in index_rows} == {
        file.name for file in tmp_path.glob("warc/*")
    }
    with pytest.raises(GuardError):
        archive.write(pages_df)


def test_handles_empty_input(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    assert archive.read(archive.write(make_df(spark, [], PAGES_SCHEMA))).isEmpty()


def test_query_round_trips_all_pages(spark, generated):
    pages = [tuple(page.values()) for page in table(generated, "pages")]
    assert_same_rows(
        collect_rows(queries.warc_round_trip(spark, generated)),
        expected_record_metadata(pages),
    )


def test_consecutive_revisits_respect_max_records_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowfold.llm.warc._FILE_RECORDS", 10)
    pages_df = spark.range(35, numPartitions=1).selectExpr(
        "id page_id", "'u' url", "'same' html"
    )
    archive = WarcArchive(spark, str(tmp_path))
    index_df = archive.write(pages_df)
    assert (
        max(row["count"] for row in collect_rows(index_df.groupBy("file").count()))
        == 10
    )
    assert sorted(
        row["page_id"] for row in collect_rows(archive.read(index_df))
    ) == list(range(35))
