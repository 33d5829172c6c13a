"""Tests for CSV files, SQL databases, the catalog, versioned tables and scratch storage.

The edge-case strings and corrupt files are synthetic test data.
"""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import messy_data
from tests.compare import assert_rows, records
from wardbook.errors import TABLE_ERRORS, MalformedFileError, MissingColumnsError
from wardbook.sources import catalog, scratch
from wardbook.sources import csv as csv_files
from wardbook.sources.commits import AppendTable, MergeTable
from wardbook.sources.lines import CsvLines
from wardbook.sources.tables import Folder


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_csv_round_trips_arbitrary_text_with_spark_and_stdlib_readers(
    spark, frame, tmp_path
):
    rng = Random(1)
    texts = [
        "".join(rng.choices('",\\\r\n \t#\x00é😀﻿a', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    texts += ["long, " * 5000, "null", "\\N", None]
    rows = [(i * i, 1, text, text) for i, text in enumerate(texts)]
    output_dir = tmp_path / "texts"
    csv_files.write_csv_batches(
        frame("row_seq long, batch_no int, a string, b string", rows), str(output_dir)
    )

    expected = [
        (1, position, text, text) for position, text in enumerate(texts, start=1)
    ]
    assert_rows(csv_files.read_csv(spark, str(output_dir)), expected)
    actual = []
    for path in sorted(output_dir.glob("*/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            actual += [record["a"] or None for record in csv.DictReader(file)]
    assert actual == texts


def test_row_positions_are_consecutive_across_files_and_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for part, start in ((9, 1), (10, 501), (100, 1001)):
        write(
            tmp_path / f"part-{part}.csv",
            "n\n" + "".join(f"{n}\n" for n in range(start, start + 500)),
        )
    df = csv_files.read_csv(spark, str(tmp_path))
    assert_rows(df, [(1, n, str(n)) for n in range(1, 1501)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_parsed_correctly_across_partitions(
    spark, tmp_path, configure, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng, path = Random(2), tmp_path / "notes.csv"
    texts = [
        "".join(rng.choices('",\n\n a', k=rng.choice([1, 2, 3, 8, 30])))
        for _ in range(900)
    ]
    rows = [*zip(texts[::2], texts[1::2]), ("many\n\nlines\r\n" * 200, "end")]
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("a", "b"), (), *rows])
        file.write(f'Screen 27",plain{line_end}{line_end}short')
    expected = [*rows, ('Screen 27"', "plain"), ("short", None)]

    assert CsvLines(spark, str(path)).lines.rdd.getNumPartitions() > 20
    actual_df = csv_files.read_csv(spark, str(path))
    assert_rows(
        actual_df,
        [(1, position, *row) for position, row in enumerate(expected, start=1)],
    )


def test_malformed_files_raise_and_empty_files_return_no_rows(spark, tmp_path):
    with pytest.raises(TABLE_ERRORS, match="open.csv ends inside a quoted field"):
        csv_files.read_csv(
            spark, write(tmp_path / "open.csv", 'a,b\n1,"never closed\n2,x\n')
        )
    write(tmp_path / "mixed/1.csv", "a,b\n1,2\n")
    write(tmp_path / "mixed/2.csv", "b,a\n1,2\n")
    with pytest.raises(MalformedFileError, match="different headers"):
        csv_files.read_csv(spark, str(tmp_path / "mixed"))
    for text in ("", "a\n"):
        path = write(tmp_path / f"{len(text)}.csv", text)
        assert_rows(csv_files.read_csv(spark, path, {"a": "bigint"}), [])


def test_csv_batches_are_matched_by_column_name(spark, tmp_path):
    write(
        tmp_path / "visits/batch_no=1/a.csv",
        "﻿visit_id,patient_id,visit_date\r\n1.0,x,2023-01-01\r\n",
    )
    write(
        tmp_path / "visits/batch_no=2/a.csv", "visit_date,patient_id,visit_id\n,7,2\n"
    )
    visits_df = Folder(spark, str(tmp_path))["visits"]
    assert_rows(visits_df, [(1, 1, 1, None, "2023-01-01"), (10**12 + 1, 2, 2, 7, None)])

    write(tmp_path / "visits/batch_no=3/a.csv", "visit_date\n2023-01-01\n")
    with pytest.raises(MissingColumnsError, match="visit_id, patient_id"):
        Folder(spark, str(tmp_path))["visits"]


def test_strict_reader_raises_and_lenient_reader_skips_or_pads_ragged_rows(
    spark, tmp_path
):
    path = write(
        tmp_path / "ragged.csv", 'a,b,c\n1,"x, ""y""",NA\n2,z\n3,z,z,\n\n"",\\,"NULL"\n'
    )
    expected = [("1", 'x, "y"', None), ("2", "z", None), (None, "\\", None)]
    assert_rows(csv_files.read_csv_lenient(spark, path), expected)
    with pytest.raises(MalformedFileError, match="record 3 of .* has too many fields"):
        csv_files.read_csv(spark, path)
    with pytest.raises(FileNotFoundError):
        csv_files.read_csv_lenient(spark, str(tmp_path / "absent.csv"))


def test_export_continues_after_failure_and_preserves_existing_files(
    spark, frame, tmp_path
):
    existing_file = write(tmp_path / "first/precious.txt", "keep")
    df = frame("n int", [(1,), (None,)])
    assert list(csv_files.export_csv({"first": df, "second": df}, str(tmp_path))) == [
        "first"
    ]
    assert_rows(csv_files.scan_csv(spark, str(tmp_path / "second")), [("1",), (None,)])
    assert Path(existing_file).read_text() == "keep"


def test_snapshot_skips_views_and_reports_corrupt_table(spark, frame, tmp_path):
    spark.sql(f"CREATE DATABASE found LOCATION '{tmp_path}/found'")
    for name in ("kept", "kept", "unwanted"):
        catalog.append_rows(
            frame("n double", [(1.0,), (float("nan"),)]), f"found.{name}"
        )
    spark.sql("CREATE VIEW found.seen AS SELECT * FROM found.kept")
    write(tmp_path / "damaged/part-0.parquet", "not Parquet")
    spark.sql(
        f"CREATE TABLE found.damaged (n int) USING parquet LOCATION '{tmp_path}/damaged'"
    )

    snapshot = catalog.snapshot_tables(spark, "found", exclude=["unwanted"])
    assert_rows(
        snapshot.shapes, [("kept", "loaded", 4, 1), ("damaged", "failed", None, None)]
    )
    assert_rows(snapshot.tables["kept"], [(1.0,), (None,)] * 2)
    assert list(snapshot.errors) == ["damaged"]


def test_snapshot_detects_corrupt_parquet_pages_with_valid_footer(spark, tmp_path):
    path = tmp_path / "part-0.parquet"
    pq.write_table(pa.table({"a": range(5000), "b": range(5000)}), path)
    page_offset = pq.read_metadata(path).row_group(0).column(1).dictionary_page_offset
    with path.open("r+b") as file:
        file.seek(page_offset)
        file.write(b"\xff" * 200)
    assert spark.read.parquet(str(path)).count() == 5000
    snapshot = catalog.take_snapshot(spark, [str(path)], spark.read.parquet)
    assert_rows(snapshot.shapes, [(str(path), "failed", None, None)])


def test_append_table_writes_are_idempotent_and_atomic(spark, frame, tmp_path):
    AppendTable(spark, str(tmp_path), "n int").append(1, frame("n int", [(1,)]))
    reopened = AppendTable(spark, str(tmp_path), "n int")
    assert_rows(reopened.append(1, frame("n int", [(2,)])), [(1,)])
    with pytest.raises(TABLE_ERRORS):
        reopened.append(
            2,
            spark.range(8).selectExpr("int(IF(id = 7, raise_error('lost'), id)) AS n"),
        )
    assert_rows(reopened.read(), [(1,)])


def test_merge_table_is_idempotent_and_keeps_history_across_compaction(
    spark, frame, tmp_path
):
    changes = {
        1: [("a", 1), ("a", 2), ("b", 5)],
        2: [("a", 4)],
        3: [("c", 1)],
        4: [],
        5: [("b", 1)],
    }
    for version in (1, 2, 2, 3, 1, 4, 5):
        table = MergeTable(
            spark, str(tmp_path), "k string, n bigint", ["k"], {"n": F.sum("n")}, 2
        )
        table.merge(version, frame("k string, n long", changes[version]))
    assert_rows(table.read(), [("a", 7), ("b", 6), ("c", 1)])
    assert_rows(
        table.history(),
        [("a", 3, 1), ("b", 5, 1), ("a", 7, 2), ("c", 1, 3), ("b", 6, 5)],
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(scratch.materialize(spark.range(1), "lasting"))
    with scratch.scratch_scope(spark):
        scoped_file = get_first_input_file(
            scratch.materialize(spark.range(1), "passing")
        )
        assert scoped_file.is_relative_to(
            urlparse(scratch.get_checkpoint_dir(spark)).path
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_folder_source_lists_tables(spark, messy):
    assert set(Folder(spark, messy)) == set(messy_data.TABLE_SCHEMAS)
    assert len(records(Folder(spark, messy)["doctors"])) == 90
