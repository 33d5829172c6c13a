"""Tests for reading CSV directory trees and detecting file changes. All data is synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
from random import Random

import pytest

from tests.compare import assert_rows
from tests.meters import measure_shuffle_bytes
from tests.test_sources import write
from wardbook.errors import TABLE_ERRORS, MalformedFileError, MissingColumnsError
from wardbook.plans import incremental
from wardbook.plans.loads.database import Database, load_csv_delivery, load_csv_tree
from wardbook.sources.csv import parse_batches, read_csv, read_csv_lenient
from wardbook.sources.lines import CsvLines
from wardbook.sources.records import read_records
from wardbook.sources.tables import Folder

PAYMENT_HEADER = "payment_id,patient_id,method,amount,payment_date,payment_status"


def split_size_conf(size: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.files.openCostInBytes": "1",
    }


def test_same_named_files_use_their_own_headers_and_line_endings(
    spark, tmp_path, configure
):
    configure(split_size_conf(500))
    rng, expected = Random(3), []
    for day, line_end in [
        ("2", "\r"),
        ("3 [a%20b]", "\r\n"),
        ("10", "\n"),
        ("11/late", "\r"),
    ]:
        values = [
            "".join(rng.choices('",\r\n aé', k=rng.randint(1, 9))) for _ in range(200)
        ]
        rows = [
            ("a", "b"),
            (),
            *zip(values[::2], values[1::2]),
            ("long\rtext\n" * 200, "end"),
        ]
        expected += rows[2:]
        content = io.StringIO(newline="")
        writer = csv.writer(content, lineterminator=line_end, quoting=csv.QUOTE_ALL)
        writer.writerows(row[::-1] if day == "10" else row for row in rows)
        write(
            tmp_path / f"day={day}/part-0.csv",
            "\ufeff" + content.getvalue().removesuffix("\r"),
        )
    df = read_csv(spark, str(tmp_path), {"a": "string", "b": "string"})
    assert_rows(
        df, [(1, position, *row) for position, row in enumerate(expected, start=1)]
    )


def test_reads_compressed_files_empty_files_and_multiline_headers(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b'\n"a\nb",path\n1,2\n'))
    write(tmp_path / "2.csv", "")
    write(tmp_path / "3.csv", '"a\nb",path\r3,4')
    df = read_csv(spark, str(tmp_path))
    assert df.columns[2:] == ["a\nb", "path"]
    assert_rows(df, [(1, 1, "1", "2"), (1, 2, "3", "4")])
    with pytest.raises(MalformedFileError, match="header .* does not end"):
        read_csv(spark, write(tmp_path / "open.csv", '"a,b\n1,2\n'))


@pytest.mark.parametrize("every", [None, 1000, 1])
def test_only_records_that_cross_splits_are_shuffled(spark, tmp_path, configure, every):
    configure(split_size_conf(500_000))
    rng, num_rows = Random(4), 100_000
    notes = [rng.randbytes(16).hex() for _ in range(num_rows)]
    if every:
        notes[::every] = [f"{note}\nmore" for note in notes[::every]]
    lines = (f'{i},"{note}"\n' for i, note in enumerate(notes))
    path = write(tmp_path / "a.csv", "n,note\n" + "".join(lines))

    def check_strict_read() -> None:
        assert read_csv(spark, path).filter("position = n + 1").count() == num_rows

    def check_lenient_read() -> None:
        assert sorted(
            read_csv_lenient(spark, path).toArrow()["note"].to_pylist()
        ) == sorted(notes)

    for check_read in (check_strict_read, check_lenient_read):
        assert measure_shuffle_bytes(spark, check_read) < len("".join(notes)) / 50
    plan = read_csv_lenient(spark, path)._jdf.queryExecution().toString()
    assert ("MapInArrow" in plan) == bool(every)


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines"), [(61, 2), (700, 3), (10**6, 1)]
)
def test_records_are_reassembled_across_split_and_batch_boundaries(
    spark, tmp_path, configure, split_bytes, batch_lines
):
    configure(split_size_conf(split_bytes))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)})
    rng = Random(split_bytes)
    lengths = rng.choices([1, 5, 20, 200], [8, 8, 4, 1], k=80)
    notes = ["".join(rng.choices('\n\n",a', k=length)) for length in lengths]
    escaped = (note.replace('"', '""') for note in notes)
    lines = (f'5" pin,"{note}"' + "\n" * rng.randint(1, 3) for note in escaped)
    df = read_csv(spark, write(tmp_path / "a.csv", "item,note\n" + "".join(lines)))
    assert_rows(df, [(1, n, '5" pin', note) for n, note in enumerate(notes, start=1)])


@pytest.mark.parametrize("letters", ['a,"', 'a,"\n\n'])
def test_reads_same_records_when_splits_exceed_broadcast_limit(
    spark, tmp_path, configure, monkeypatch, letters
):
    configure(split_size_conf(300))
    monkeypatch.setattr("wardbook.sources.records.MOST_BROADCAST_BYTES", 0)
    rng = Random(6)
    notes = ("".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(200))
    lines = ['"' + note.replace('"', '""') + '"' for note in notes]
    csv_lines = CsvLines(spark, write(tmp_path / "a.csv", "\n".join(["note", *lines])))
    records_df = read_records(csv_lines, {}).select("position", "record")
    assert_rows(records_df, list(enumerate(lines, start=1)))
    assert (
        "BroadcastExchange"
        not in records_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "content", ["b,a\n2,1\n4,3\n", "a,b\n1,2\n", "a,b\n1,2\n3,4\n5,6\n"]
)
def test_parse_fails_if_file_changes_after_fingerprinting(spark, tmp_path, content):
    csv_lines = CsvLines(spark, write(tmp_path / "a.csv", "a,b\n1,2\n3,4\n"))
    csv_lines.fingerprint()
    write(tmp_path / "a.csv", content)
    with pytest.raises(TABLE_ERRORS, match="changed while it was being read"):
        parse_batches({1: csv_lines})


@pytest.mark.parametrize(("suffix", "packer"), [("gz", gzip), ("bz2", bz2)])
def test_discovers_compressed_table_and_numbers_its_rows(
    spark, tmp_path, configure, suffix, packer
):
    configure(split_size_conf(60_000))
    rng, num_rows = Random(7), 10_000
    text = "n,note\n" + "".join(
        f"{n + 1},{rng.randbytes(16).hex()}\n" for n in range(num_rows)
    )
    (tmp_path / f"notes.csv.{suffix}").write_bytes(packer.compress(text.encode(), 1))
    tables = Folder(spark, str(tmp_path))
    assert list(tables) == ["notes"]
    assert tables["notes"].filter("row_seq = n").count() == num_rows
    uncompressed = CsvLines(spark, write(tmp_path / "plain.csv", text))
    assert tables.csv_batches("notes")[1].fingerprint() == uncompressed.fingerprint()


def test_read_fails_unless_both_passes_use_the_same_splits(spark, tmp_path, configure):
    configure(split_size_conf(300))
    path = write(tmp_path / "a.csv", "n\n" + "".join(f"{n}\n" for n in range(1, 500)))
    records_df = read_records(CsvLines(spark, path), {}).select("position", "record")
    configure(split_size_conf(77) | {"spark.sql.files.minPartitionNum": "40"})
    assert_rows(records_df, [(n, str(n)) for n in range(1, 500)])
    write(tmp_path / "a.csv", "n\n" * 2000)
    with pytest.raises(TABLE_ERRORS, match="changed while it was being read"):
        records_df.select("*").collect()


def test_fingerprint_depends_on_line_order_but_not_split_size(
    spark, tmp_path, configure
):
    def compute_fingerprint(lines) -> tuple:
        return CsvLines(
            spark, write(tmp_path / "a.csv", "\n".join(["n", *lines]))
        ).fingerprint()

    lines = list(map(str, range(70_000)))
    fingerprints = {compute_fingerprint(lines)}
    for split_bytes in (9_001, 150_000):
        configure(split_size_conf(split_bytes))
        fingerprints.add(compute_fingerprint(lines))
    assert len(fingerprints) == 1
    lines[3], lines[3 + 2**16] = lines[3 + 2**16], lines[3]
    assert compute_fingerprint(lines) not in fingerprints
    assert compute_fingerprint("abba") != compute_fingerprint("baab")


def test_fingerprint_differs_when_identical_lines_form_different_records(
    spark, tmp_path
):
    trees = [['n\n"a\nb"\nn\nc'], ['n\n"a\nb"', "n\nc"], ['n\r"a\rb"\rn\rc']]
    for tree_idx, files in enumerate(trees):
        for file_idx, content in enumerate(files):
            write(tmp_path / f"{tree_idx}/{file_idx}.csv", content)
    fingerprints = {
        CsvLines(spark, f"{tmp_path}/{tree_idx}").fingerprint()
        for tree_idx in range(len(trees))
    }
    assert [fingerprint.size for fingerprint in fingerprints] == [5, 5, 5]


def write_payments_csv(folder, *payments: tuple) -> str:
    lines = [
        f"{payment_id},1,cash,{amount},2023-01-01,pending"
        for payment_id, amount in payments
    ]
    write(folder / "payments.csv", "\n".join([PAYMENT_HEADER, *lines]))
    return str(folder)


def test_upserts_corrections_from_each_changed_file_regardless_of_history(
    spark, tmp_path
):
    deliveries = [
        ([10], 10, 1),
        ([99], 99, 2),
        ([10], 10, 3),
        ([10, 99], 99, 4),
        ([99, 10], 10, 6),
        ([99, 10], 10, 6),
        ([55, 10], 10, 8),
    ]
    for amounts, *expected in deliveries:
        input_dir = write_payments_csv(
            tmp_path / "in", *((1, amount) for amount in amounts)
        )
        merged_df = incremental.upsert_payment_corrections(
            spark, input_dir, f"{tmp_path}/merged"
        )
        assert_rows(merged_df.select("amount", "versions"), [tuple(expected)])


def test_loads_reordered_file_and_skips_unchanged_file(spark, tmp_path, configure):
    def write_and_load(*lines: str):
        write(
            tmp_path / "in/chronic_diseases.csv",
            "\n".join(["disease_id,disease_name", *lines]),
        )
        folders = f"{tmp_path}/in", f"{tmp_path}/database"
        outcomes_df = load_csv_delivery(spark, *folders, tables=["chronic_diseases"])
        return outcomes_df.select("position", "outcome", "stored_id")

    assert_rows(
        write_and_load("1," + "x" * 101, "1,gout"),
        [(1, "rejected", None), (2, "dropped", None)],
    )
    assert_rows(
        write_and_load("1,gout", "1," + "x" * 101),
        [(1, "inserted", 1), (2, "dropped", None)],
    )
    configure(split_size_conf(26))
    assert_rows(
        write_and_load("1,gout", "1," + "x" * 101),
        [(1, "skipped", None), (2, "skipped", None)],
    )
    assert Database(spark, f"{tmp_path}/database").report().count() == 2
    with pytest.raises(FileNotFoundError, match="visits"):
        load_csv_delivery(
            spark, f"{tmp_path}/in", f"{tmp_path}/database", tables=["visits"]
        )


def test_loads_directory_tree_as_one_delivery_in_code_point_order(
    spark, frame, tmp_path
):
    def load():
        parent_tables = {
            f"{entity}s": frame(f"{entity}_id long", [(1,)])
            for entity in ("doctor", "patient")
        }
        load_args = f"{tmp_path}/in", "appointments", f"{tmp_path}/database"
        return load_csv_tree(spark, *load_args, source=parent_tables).select(
            "path", "position", "outcome"
        )

    with pytest.raises(FileNotFoundError):
        load()
    header = "appointment_id,doctor_id,patient_id,appointment_date,notes"
    write(
        tmp_path / "in/b=2/a.csv",
        f"{header}\r7,1,1,2023-01-01,\r,,,,\r8,1,2,2023-01-01",
    )
    write(tmp_path / "in/b=10/a.csv", f'{header}\n\n7,1,1,2023-01-01,"x\ry"\n')
    write(tmp_path / "in/b=3/a.csv", "appointment_id,notes\n")
    with pytest.raises(
        MissingColumnsError, match="doctor_id, patient_id, appointment_date"
    ):
        load()

    write(tmp_path / "in/b=3/a.csv", header)
    outcomes = {
        ("b=10/a.csv", 1): "inserted",
        ("b=2/a.csv", 1): "duplicate",
        ("b=2/a.csv", 2): "missing",
        ("b=2/a.csv", 3): "orphan",
    }
    assert_rows(
        load(), [(*location, outcome) for location, outcome in outcomes.items()]
    )
    assert_rows(load(), [(*location, "skipped") for location in outcomes])
    appointments = Database(spark, f"{tmp_path}/database").loaded["appointments"]
    assert_rows(appointments.rows().select("notes"), [("x\ry",)])
    assert_rows(
        appointments.report().select("rows_read", "inserted", "rejected"), [(4, 1, 3)]
    )
