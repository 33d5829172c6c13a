"""Deterministic, sharded WARC writer and reader.

Records are range-partitioned and sorted by page id. Each partition is written by one task, which
rolls files by compressed size. Ranges, headers and record ids depend only on the data, so the same
pages produce byte-identical output on any cluster, and task retries are idempotent.

Records follow WARC 1.1 (ISO 28500), and each is compressed as a separate gzip member.

Each file is written under a temporary name and renamed on completion. The manifest is committed
last with a single rename, and readers ignore any file it does not list. Tasks access the output
directory through Arrow file systems: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, groupby
from math import isqrt
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow.fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, sha1

from wardbook.llm.cluster import (
    Batches,
    column,
    salted_join_groups,
    map_batches,
    store,
    hash_to_unit_interval,
)
from wardbook.session import get_shuffle_partitions
from wardbook.sources.files import Location

MANIFEST_SCHEMA = "file string, records bigint, bytes bigint, sha256 string, first_id bigint, last_id bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, payload binary, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_record string, "
    "file string"
)

# File systems that tasks can access, as a mapping from Hadoop URI scheme to Arrow URI scheme.
URI_SCHEMES = {
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "viewfs": "viewfs",
}

_MIN_RANGE_BYTES = 2**18
_SAMPLES_PER_RANGE = 16
_HEADER_BYTES = 500

_ROW_BATCH_SIZE = 128

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 10**9,
    revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    compression: int = 6,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    range_bytes: int | None = None,
) -> DataFrame:
    """Write one WARC record per row, in id order, and return the manifest with one row per file.

    Payloads of at least `revisit_bytes` bytes are deduplicated: the row with the largest id is
    written as a `response` and its duplicates as `revisit` records. Smaller payloads are always
    responses. A file is at most `file_bytes` bytes unless it holds a single oversized record.
    `date` is used as the WARC-Date of every record. Each task writes about `range_bytes` of
    payload. By default, task count and task size both scale with the square root of the input
    size, reaching about 20,000 tasks of 5 GB for 100 TB.

    Null payloads are written as empty. Null URLs become `about:blank`, and spaces and control
    characters in URLs are percent-encoded. Null ids sort first. Rows tied for the largest id are
    all responses. Empty input gives an empty manifest. Payloads are never truncated, and other
    columns are ignored regardless of their names.

    Raises `FileExistsError` if `folder` already has a manifest. A directory left by a failed run
    can be reused.
    """
    spark = pages.sparkSession
    writer = _WarcWriter(
        to_arrow_uri(Location(spark, folder).uri()), file_bytes, date, compression
    )
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    rows = pages.select(
        column(id_column).cast("bigint").alias("page_id"),
        make_valid_utf8(column(url_column)).alias("url"),
        coalesce(column(payload_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha1("payload"))
    digests = store(
        rows.select("page_id", "digest", length("payload").alias("bytes")), "digests"
    )

    # Each revisit marker row sorts just before its page, so payloads are shuffled only once.
    with_markers = rows.unionByName(
        _find_revisits(digests, revisit_bytes), allowMissingColumns=True
    )
    splits = [
        float("-inf"),
        *_compute_range_boundaries(digests, range_bytes),
        float("inf"),
    ]
    range_key = coalesce(col("page_id").cast("double"), lit(splits[0]))
    bucketizer = Bucketizer(splits=splits, inputCol="place", outputCol="range")
    bucketed = bucketizer.transform(with_markers.withColumn("place", range_key)).drop(
        "place"
    )
    ordered = (
        bucketed.withColumn("range", col("range").cast("int"))
        .repartitionById(len(splits) - 1, "range")
        .sortWithinPartitions(
            "range", "page_id", "digest", col("refers_to").isNull(), "url"
        )
    )
    temp_path = f"{folder}/_manifest-{uuid.uuid4().hex}"
    map_batches(ordered, writer.write, MANIFEST_SCHEMA).write.json(temp_path)
    Location(spark, temp_path).move_to(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive. Raises `FileNotFoundError` if it is missing."""
    Location(spark, f"{folder}/manifest").require()
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive's response and revisit records into a DataFrame with `RECORD_SCHEMA`.

    A revisit has a null `payload` but carries the length and digest of the original. If `payloads`
    is false, payloads are validated but not returned. Files are streamed, and a digest mismatch or
    missing record fails the job.
    """
    manifest = read_manifest(spark, folder)
    manifest = manifest.repartition(
        min(max(manifest.count(), 1), 4 * get_shuffle_partitions(spark))
    )
    read_files = partial(
        _read_warc_files,
        uri=to_arrow_uri(Location(spark, folder).uri()),
        payloads=payloads,
    )
    return map_batches(manifest, read_files, RECORD_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return each record's `page_id`, `url` and `payload`, resolving revisits to their response."""
    records = store(records, "records")
    responses = records.filter(col("record_type") == "response")
    revisits = records.filter(col("record_type") == "revisit").drop("payload")
    originals = responses.select(col("record_id").alias("refers_to_record"), "payload")
    referenced = revisits.groupBy("refers_to_record").agg(F.count("*").alias("size"))
    referenced = store(
        referenced.join(originals, "refers_to_record", "left"), "originals"
    )
    resolved = salted_join_groups(
        revisits, referenced, "refers_to_record", ["record_id"]
    )
    columns = "page_id", "url", "payload"
    return responses.select(*columns).union(resolved.select(*columns))


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    candidates = digests.filter(col("bytes") >= min_bytes)
    duplicate_groups = (
        candidates.groupBy("digest")
        .agg(F.count("*").alias("size"), F.max("page_id").alias("refers_to"))
        .filter(col("size") > 1)
    )
    return (
        salted_join_groups(
            candidates, store(duplicate_groups, "copies"), "digest", ["page_id"]
        )
        .filter(~col("page_id").eqNullSafe(col("refers_to")))
        .select("page_id", "digest", "refers_to")
    )


def _compute_range_boundaries(
    digests: DataFrame, range_bytes: int | None
) -> list[float]:
    """Return the page ids that split the pages into ranges of roughly equal byte size.

    Spark's built-in range partitioning samples per partition, so its boundaries vary between runs.
    Here pages are sampled deterministically by id hash, weighted by size, at about 16 per range.
    """
    weight = col("bytes").cast("bigint") + _HEADER_BYTES
    total_bytes = digests.agg(F.sum(weight)).first()[0] or 0
    target_bytes = range_bytes or max(
        isqrt(total_bytes * _MIN_RANGE_BYTES), _MIN_RANGE_BYTES
    )
    sample = digests.filter(
        hash_to_unit_interval(col("page_id"))
        < weight * _SAMPLES_PER_RANGE / target_bytes
    ).dropna()
    sampled_ids = sample.select(col("page_id").cast("double")).distinct()
    sorted_ids = sorted(page_id for (page_id,) in sampled_ids.collect())
    return sorted_ids[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE] or [float(2**64)]


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI. Raises `ValueError` for schemes not in `URI_SCHEMES`."""
    scheme, _, rest = uri.partition(":")
    if scheme not in URI_SCHEMES:
        raise ValueError(
            f"tasks cannot reach {uri}: its scheme is none of {', '.join(URI_SCHEMES)}"
        )
    return f"{URI_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"


@dataclass(frozen=True)
class _WarcWriter:
    uri: str
    file_bytes: int
    date: str
    compression: int

    def write(self, batches: Batches) -> Iterator[Sequence]:
        """Write a partition's sorted rows and yield one manifest entry per file."""
        chunks = (
            b[i : i + _ROW_BATCH_SIZE]
            for b in batches
            for i in range(0, len(b), _ROW_BATCH_SIZE)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for range_id, range_rows in groupby(rows, itemgetter("range")):
            records = self._records(range_rows)
            file_counter = count()
            record = next(records, None)
            while record:
                filename = f"pages-{range_id:06d}-{next(file_counter):05d}.warc.gz"
                manifest_entry, record = self._write_file(filename, record, records)
                yield [[value] for value in manifest_entry]

    def _records(self, rows: Iterable[dict]) -> Iterator[tuple[int | None, bytes]]:
        for (page_id, digest), group in groupby(rows, itemgetter("page_id", "digest")):
            original_id, duplicate_counter = None, count()
            for row in group:
                if row["payload"] is None:
                    original_id = row["refers_to"]
                    continue
                url = re.sub(
                    r"[\x00-\x20\x7f]",
                    lambda m: quote(m[0]),
                    row["url"] or "about:blank",
                )
                fields = {
                    "WARC-Type": "response" if original_id is None else "revisit",
                    "WARC-Record-ID": record_id(
                        f"{page_id}/{digest}/{next(duplicate_counter)}"
                    ),
                    "WARC-Date": self.date,
                    "WARC-Target-URI": url,
                    "WARC-Page-ID": page_id,
                    "WARC-Payload-Digest": format_digest(digest),
                    "Content-Type": "application/http; msgtype=response",
                }
                block = build_http_header(len(row["payload"]))
                if original_id is None:
                    block += row["payload"]
                else:
                    fields["WARC-Profile"] = REVISIT_PROFILE
                    fields["WARC-Refers-To"] = record_id(f"{original_id}/{digest}/0")
                    fields["WARC-Refers-To-Page-ID"] = original_id
                yield page_id, compress_record(fields, block, self.compression)

    def _write_file(
        self, filename: str, record: tuple, remaining: Iterator[tuple]
    ) -> tuple:
        """Write one file and return its manifest entry and the next unwritten record, if any."""
        fs, folder = pyarrow.fs.FileSystem.from_uri(self.uri)
        fs.create_dir(folder)
        temp_path = f"{folder}/_{filename}.{uuid.uuid4().hex}.open"
        warcinfo = self._warcinfo(filename)
        digest = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        n_records = 0
        first_id = record[0]
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            stream.write(warcinfo)
            while record and (
                not n_records or size + len(record[1]) <= self.file_bytes
            ):
                last_id, gzip_member = record
                stream.write(gzip_member)
                digest.update(gzip_member)
                size, n_records, record = (
                    size + len(gzip_member),
                    n_records + 1,
                    next(remaining, None),
                )
        fs.move(temp_path, f"{folder}/{filename}")
        return (
            filename,
            n_records,
            size,
            digest.hexdigest(),
            first_id,
            last_id,
        ), record

    def _warcinfo(self, filename: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": record_id(f"{self.date}/{filename}"),
            "WARC-Date": self.date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: wardbook\r\nformat: WARC File Format 1.1\r\n"
        return compress_record(fields, block, self.compression)


def _read_warc_files(batches: Batches, uri: str, payloads: bool) -> Iterator[Sequence]:
    fs, folder = pyarrow.fs.FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        filename, n_records = entry["file"], 0
        raw = fs.open_input_stream(
            f"{folder}/{filename}", compression=None, buffer_size=2**20
        )
        with raw, gzip.open(raw) as file:
            records = (
                r for r in read_records(file) if r.fields["warc-type"] != "warcinfo"
            )
            for rows in batched(
                (_record_to_row(record, filename, payloads) for record in records),
                _ROW_BATCH_SIZE,
            ):
                n_records += len(rows)
                yield list(zip(*rows))
        if n_records != entry["records"]:
            raise CorruptArchiveError(
                f"{filename} has {n_records} of {entry['records']} records"
            )


def _record_to_row(record: WarcRecord, filename: str, include_payload: bool) -> tuple:
    fields, (headers, payload) = record.fields, parse_http_message(record.block)
    record_type = fields["warc-type"]
    digest = parse_digest(fields["warc-payload-digest"])
    if record_type == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise CorruptArchiveError(
            f"{filename}: {fields['warc-record-id']} has the wrong payload"
        )
    page_id, refers_to = (
        fields.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return (
        page_id and int(page_id),
        fields["warc-target-uri"],
        record_type,
        fields["warc-record-id"],
        payload if include_payload and record_type == "response" else None,
        len(payload) if record_type == "response" else int(headers["content-length"]),
        digest,
        refers_to and int(refers_to),
        fields.get("warc-refers-to"),
        filename,
    )


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or does not match its digests or manifest."""


class WarcRecord(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def record_id(name: str) -> str:
    """Return a deterministic WARC record id (a UUIDv5 URN) derived from `name`."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def format_digest(sha1_hex: str) -> str:
    """Format a hex SHA-1 digest as a WARC header value, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_digest(header_value: str | None) -> str | None:
    """Parse a base32 or hex SHA-1 header value to lowercase hex. Returns None if not SHA-1."""
    algorithm, _, value = (header_value or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML response of `payload_bytes` bytes."""
    content_type = "Content-Type: text/html; charset=utf-8"
    return (
        f"HTTP/1.1 200 OK\r\n{content_type}\r\nContent-Length: {payload_bytes}".encode()
        + _BLANK_LINE
    )


def parse_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into its headers and payload."""
    header, _, payload = block.partition(_BLANK_LINE)
    return _parse_headers(header.split(b"\r\n")[1:]), payload


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting None fields."""
    digest = format_digest(hashlib.sha1(block).hexdigest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed WARC stream, validating their block digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {version[:40]!r}")
        fields = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields.get("content-length", 0)))
        digest = parse_digest(fields.get("warc-block-digest"))
        if stream.read(4) != _BLANK_LINE or digest not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} is damaged"
            )
        yield WarcRecord(fields, block)


def _parse_headers(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}
