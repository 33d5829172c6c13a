"""Tests for WARC archives of synthetic pages: round trips, file sizes, determinism and commits."""

from __future__ import annotations

import gzip
import re
from hashlib import sha1, sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_matches_sql, assert_rows, records
from tests.llm.conftest import EDGE_CASE_TEXTS, collect_by_id, generate_text
from wardbook.llm import queries, queries_sql
from wardbook.llm.warc import read_warc, restore_pages, to_arrow_uri, write_warc

PAGE_SCHEMA = "page_id bigint, url string, html string"

HTML = [
    *EDGE_CASE_TEXTS,
    "WARC/1.1\r\n\r\n",
    *["é" * 500, "e" * 999] * 2,
    generate_text(0, 100_000),
]
HTML += [generate_text(1 if i % 3 == 0 else 100 + i, 700) for i in range(300)]
ROWS = [(i - 5, f"https://example.test/{i}", html) for i, html in enumerate(HTML)]


def read_archive_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_pages_round_trip_and_duplicates_refer_to_last_occurrence(
    spark, frame, tmp_path
):
    archive_dir = str(tmp_path / "with space")
    write_warc(frame(PAGE_SCHEMA, ROWS), archive_dir)
    payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    last_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    actual = collect_by_id(read_warc(spark, archive_dir), "page_id")
    for page_id, payload in payloads.items():
        row = actual[page_id]
        canonical_id = last_id_by_payload.get(payload, page_id)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == sha1(payload).hexdigest()
        expected = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        assert (row["record_type"], row["refers_to"]) == expected
    restored_df = restore_pages(read_warc(spark, archive_dir))
    assert_rows(
        restored_df, [(page_id, url, payloads[page_id]) for page_id, url, _ in ROWS]
    )


def test_files_are_rolled_sorted_and_independent_of_partitioning(
    frame, tmp_path, configure
):
    manifest = records(
        write_warc(frame(PAGE_SCHEMA, ROWS), str(tmp_path / "a"), file_bytes=20_000)
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    write_warc(
        frame(PAGE_SCHEMA, ROWS[::-1]).repartition(5),
        str(tmp_path / "b"),
        file_bytes=20_000,
    )
    files = read_archive_bytes(tmp_path / "a")
    assert (
        files == read_archive_bytes(tmp_path / "b")
        and len({name[:12] for name in files}) > 1
    )

    manifest_by_file = {
        entry["file"]: (entry["bytes"], entry["sha256"]) for entry in manifest
    }
    assert manifest_by_file == {
        name: (len(data), sha256(data).hexdigest()) for name, data in files.items()
    }
    assert all(entry["bytes"] <= 20_000 or entry["records"] == 1 for entry in manifest)
    page_ids = re.findall(
        rb"\r\nWARC-Page-ID: (-?\d+)", gzip.decompress(b"".join(files.values()))
    )
    assert list(map(int, page_ids)) == [row[0] for row in ROWS]


def test_handles_nulls_duplicate_rows_and_url_header_injection(spark, frame, tmp_path):
    html = "x" * 1000
    rows = [
        (None, None, html),
        (3, "a b\r\nWARC-Type: é", None),
        (7, "u", html),
        (7, "u", html),
    ]
    write_warc(frame(PAGE_SCHEMA, rows + [(2, "v", html)] * 2), str(tmp_path))
    result_df = read_warc(spark, str(tmp_path))
    expected = [(None, "about:blank", 7), (3, "a%20b%0D%0AWARC-Type:%20é", None)]
    expected += [(7, "u", None), (2, "v", 7)] * 2
    assert_rows(result_df.select("page_id", "url", "refers_to"), expected)
    assert result_df.select("record_id").distinct().count() == 6


def test_archive_is_committed_only_when_manifest_exists(spark, frame, tmp_path):
    # Simulate leftover files from a run that failed before writing its manifest.
    for name in (
        "pages-000000-00000.warc.gz",
        "pages-000009-00000.warc.gz",
        "_pages.open",
    ):
        (tmp_path / name).write_bytes(b"torn")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(frame(PAGE_SCHEMA, ROWS[:3]), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 3
    with pytest.raises(FileExistsError):
        write_warc(frame(PAGE_SCHEMA, ROWS[:3]), str(tmp_path))


def test_read_fails_on_corrupted_payload(spark, frame, tmp_path):
    write_warc(frame(PAGE_SCHEMA, [(1, "u", "honest text")]), str(tmp_path))
    # Simulate corruption by modifying the stored payload.
    (warc_path,) = tmp_path.glob("*.warc.gz")
    content = gzip.decompress(warc_path.read_bytes())
    warc_path.write_bytes(gzip.compress(content.replace(b"honest", b"forged")))
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_archived_pages_query_matches_sql(spark, small):
    assert_matches_sql(
        queries.archived_pages(spark, small), queries_sql.ARCHIVED_PAGES, small
    )


def test_archived_pages_query_matches_python_reference_with_duplicates(
    spark, small, tmp_path
):
    source_df = spark.read.parquet(f"{small}/pages.parquet")
    pages_df = source_df.union(
        source_df.withColumn("page_id", -1 - source_df.page_id).filter(
            "page_id % 2 = 0"
        )
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    payloads = sorted(
        (row["page_id"], (row["html"] or "").encode()) for row in records(pages_df)
    )
    last_id_by_payload = {
        payload: page_id for page_id, payload in payloads if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in payloads:
        record_fields = (
            ("response", None)
            if last_id_by_payload.get(payload, page_id) == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *record_fields)
        )
    assert any("revisit" in row for row in expected)
    assert_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_task_count_depends_on_input_size_and_range_bytes(frame, tmp_path):
    pages_df = frame(PAGE_SCHEMA, [(i, "u", f"{i:500}") for i in range(4000)])
    manifest = records(write_warc(pages_df, str(tmp_path), range_bytes=50_000))
    assert 65 < len(manifest) < 100


def test_converts_hadoop_uris_to_arrow_uris():
    assert to_arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b"
    assert to_arrow_uri("hdfs://node:8020/a") == "hdfs://node:8020/a"
    with pytest.raises(ValueError, match="ftp://host/a"):
        to_arrow_uri("ftp://host/a")
