"""Write pages to indexed WARC 1.1 archives and read back selected records.

Each record is a separate gzip member, so any byte range of whole records decodes independently.
The index is a Parquet table with each record's file, offset, length, URL and digest. Readers
filter the index first, then fetch nearby records with a single range read.

Tasks access storage through pyarrow filesystems. A file is renamed to its content hash only once
it is complete, and Spark commits index rows only for successful task attempts. Losing an executor
can therefore leave an orphaned file, but never an incorrect or duplicate index entry.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rowfold.errors import GuardError
from rowfold.functions.sql import named
from rowfold.operators.keyed import join_many_to_one
from rowfold.sources.files import exists, qualify_path
from rowfold.workspace import materialize

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
INDEX_SCHEMA = pa.schema([*_METADATA_FIELDS, *_LOCATION_FIELDS])
RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31

# Tasks buffer index rows until a file is complete, and small revisit records are slow to fill one.
_FILE_RECORDS = 100_000


@dataclass(frozen=True)
class WarcArchive:
    """A directory shared by all executors, with WARC files in `warc` and their index in `index`.

    Attributes:
        file_bytes: Target file size. Files roll over at this size or at 100,000 records.
        largest_gap: Maximum gap in bytes between records coalesced into one read.
        largest_read: Maximum size in bytes of a coalesced read.
        task_bytes: Approximate number of record bytes read per task.
    """

    spark: SparkSession
    folder: str
    file_bytes: int = 256 << 20
    largest_gap: int = 256 << 10
    largest_read: int = 4 << 20
    task_bytes: int = 128 << 20

    def write(
        self,
        pages: DataFrame,
        revisit_from: int = 0,
        captured_at: datetime | None = None,
    ) -> DataFrame:
        """Write a record for each row of `pages` (`page_id`, `url`, `html`) and return the index.

        Payloads of at least `revisit_from` bytes are deduplicated: the page with the lowest ID is a
        `response`, and the rest are `revisit` records that reference it in `refers_to` and have no
        payload. A failed write can be retried. Raises `GuardError` if the index is not empty.

        A null `html` becomes an empty payload. In record headers, a null URL becomes `about:blank`
        and invalid URL characters are percent-encoded; the index keeps the original URL.
        Duplicate rows produce duplicate records, and a row with a null ID is always a response.
        Empty input produces an empty index and no WARC files.
        """
        if exists(self.spark, f"{self.folder}/index") and not self.index().isEmpty():
            raise GuardError("the folder already holds an archive")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        uri = self._files_uri()
        file_bytes = self.file_bytes

        def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = _rows(batches)
            for first_row in rows:
                yield _write_file(uri, chain([first_row], rows), date, file_bytes)

        payloads = pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(nvl(html, '')) AS payload"
        )
        entries = _with_originals(payloads, revisit_from).mapInArrow(
            write_files, from_arrow_schema(INDEX_SCHEMA)
        )
        entries.write.parquet(f"{self.folder}/index", mode="append")
        return self.index()

    def index(self) -> DataFrame:
        """Return the index, with one row per record and the columns of `INDEX_SCHEMA`."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(self, selection: DataFrame) -> DataFrame:
        """Read the records for `selection`, a subset of the index, as `RECORD_SCHEMA` rows.

        All columns are parsed from the WARC files. Response payloads are verified against their
        digests, and a corrupt record fails the job. Revisit records have a null `payload`.
        """
        uri = self._files_uri()
        largest_gap = self.largest_gap
        largest_read = self.largest_read

        def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for filename, file_locations in groupby(_rows(batches), itemgetter("file")):
                fs, folder = FileSystem.from_uri(uri)
                with fs.open_input_file(f"{folder}/{filename}") as file:
                    spans = (
                        (loc["offset"], loc["offset"] + loc["length"])
                        for loc in file_locations
                    )
                    for run in coalesce_ranges(spans, largest_gap, largest_read):
                        yield _read_coalesced_range(file, run)

        locations = selection.select("file", "offset", "length")
        selected_bytes = locations.selectExpr("nvl(sum(length), 0)").first()[0]
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            selected_bytes // self.task_bytes,
        )
        partitioned = locations.repartitionByRange(num_partitions, "file", "offset")
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_ranges, from_arrow_schema(RECORD_SCHEMA)
        )

    def read_pages(self, selection: DataFrame) -> DataFrame:
        """Read `page_id`, `url` and `html` for an index subset, resolving revisits to responses."""
        join_keys = ["holder", "payload_digest"]
        response_id_expr = "struct(nvl(refers_to, page_id) AS page_id) AS holder"
        requested_pages = selection.selectExpr(
            "page_id", "url", "payload_digest", response_id_expr
        )
        responses = (
            self.index()
            .where("record_type = 'response'")
            .selectExpr("*", response_id_expr)
        )
        matched_responses = responses.dropDuplicates(join_keys).join(
            requested_pages.select(*join_keys).distinct(), join_keys, "semi"
        )
        payloads = self.read(matched_responses).selectExpr(
            response_id_expr, "payload_digest", "string(payload) AS html"
        )
        return join_many_to_one(requested_pages, payloads, join_keys).select(
            "page_id", "url", "html"
        )

    def _files_uri(self) -> str:
        return re.sub("^s3a:", "s3:", qualify_path(self.spark, f"{self.folder}/warc"))


def coalesce_ranges(
    spans: Iterable[tuple[int, int]], largest_gap: int, largest_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted `[start, end)` byte ranges into runs that can each be fetched in one read."""
    run: list[tuple[int, int]] = []
    run_bytes = 0
    for start, end in spans:
        gap = max(start - run[-1][1], 0) if run else 0
        if run and (gap > largest_gap or run_bytes + gap + end - start > largest_read):
            yield run
            run, run_bytes, gap = [], 0, 0
        run.append((start, end))
        run_bytes += gap + end - start
    if run:
        yield run


def _with_originals(payloads: DataFrame, revisit_from: int) -> DataFrame:
    """Add an `original` column with the `page_id` and `url` that a revisit refers to.

    Duplicates are detected from digests alone, then joined back to the payloads by page. This
    avoids skew even when a large fraction of pages share one payload.
    """
    hashed = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    candidates = hashed.where(
        f"length(payload) >= {revisit_from} AND page_id IS NOT NULL"
    )
    candidates = materialize(candidates.drop("payload"), "payload-digests")
    originals = candidates.groupBy("content").agg(
        *named(original="min(struct(page_id, url))", last_id="max(page_id)")
    )
    revisits = (
        join_many_to_one(
            candidates.drop("url"),
            originals.where("original.page_id < last_id"),
            ["content"],
        )
        .where("original.page_id < page_id")
        .select("page_id", "content", "original")
    )
    revisits = materialize(revisits.distinct(), "revisits")
    return join_many_to_one(hashed, revisits, ["page_id", "content"], "left").drop(
        "content"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_file(
    uri: str, pages: Iterable[dict], date: str, file_bytes: int
) -> pa.RecordBatch:
    """Write pages until the file is full or the input is exhausted, and return their index rows."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/{uuid.uuid4().hex}.open"
    entries = []
    offset = 0
    checksum = hashlib.sha256()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for page in islice(pages, _FILE_RECORDS):
            metadata, record = _encode_record(page, date)
            gzip_member = zlib.compress(record, wbits=_GZIP_WBITS)
            file.write(gzip_member)
            checksum.update(gzip_member)
            entries.append({**metadata, "offset": offset, "length": len(gzip_member)})
            offset += len(gzip_member)
            if offset >= file_bytes:
                break
    filename = f"{checksum.hexdigest()[:32]}.warc.gz"
    fs.move(temp_path, f"{folder}/{filename}")
    return pa.RecordBatch.from_pylist(
        [{**entry, "file": filename} for entry in entries], INDEX_SCHEMA
    )


def _read_coalesced_range(
    file: pa.NativeFile, run: list[tuple[int, int]]
) -> pa.RecordBatch:
    base_offset = run[0][0]
    buffer = memoryview(file.read_at(run[-1][1] - base_offset, base_offset))
    gzip_members = (
        buffer[start - base_offset : end - base_offset] for start, end in run
    )
    records = [
        _decode_record(zlib.decompress(member, _GZIP_WBITS)) for member in gzip_members
    ]
    return pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"], _URL_SAFE_CHARS) if page["url"] else "about:blank"


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response in any file."""
    name = f"{_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _encode_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index metadata and its serialized WARC record."""
    payload = page["payload"]
    original = page["original"]
    digest = _payload_digest(payload)
    record_type = "revisit" if original else "response"
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    metadata = {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": record_type,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "refers_to": fields.get("Refers-To-Page-ID"),
    }
    return metadata, _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _decode_record(record: bytes) -> dict:
    warc_header, http_header, payload = record.removesuffix(_BLANK_LINE).split(
        _BLANK_LINE, 2
    )
    fields = _fields(warc_header)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    content_length = int(_fields(http_header)["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), _payload_digest(payload)) != (
        content_length,
        digest,
    ):
        raise OSError(
            f"the payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": content_length,
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }
