"""Tests for the synthetic database: constraints, distributions and loading without repairs."""

from __future__ import annotations

import csv

import pytest

from tests.compare import assert_rows, assert_uniform, records
from wardbook.model import TABLES
from wardbook.operators import generate
from wardbook.plans.generator import generate_database
from wardbook.plans.loads.database import Database

SIZE = 600


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("made-up")
    rows = records(generate_database(spark, SIZE, str(folder)).orderBy("position"))
    return folder, {
        n: [r["csv_line"] for r in rows if r["table_name"] == n] for n in TABLES
    }


def column(generated, table: str, name: str) -> list[str]:
    return [
        row[TABLES[table].columns.index(name)]
        for row in csv.reader(generated[1][table])
    ]


def test_output_files_contain_returned_lines_in_order(generated):
    folder, lines = generated
    for name, table in TABLES.items():
        parts = [
            path.read_text().splitlines()
            for path in sorted(folder.glob(f"{name}.csv/*.csv"))
        ]
        assert {part[0] for part in parts} == {
            ",".join(f.given_name for f in table.fields)
        }
        assert [line for part in parts for line in part[1:]] == lines[name]
        assert all(all(row) for row in csv.reader(lines[name]))
        if len(table.key) == 1:
            assert column(generated, name, *table.key) == [
                str(n + 1) for n in range(SIZE)
            ]


def test_every_row_loads_without_a_repair(spark, generated, tmp_path):
    database = Database(spark, str(tmp_path))
    database.load(str(generated[0]))
    report_df = database.report().select("table_name", "inserted", "repaired")
    assert_rows(report_df, [(name, SIZE, 0) for name in TABLES])


def test_foreign_keys_and_enums_are_uniform_and_hire_year_follows_graduation(generated):
    for name, table in TABLES.items():
        for field in table.fields:
            values = column(generated, name, field.name)
            if field.listed:
                assert_uniform(values, set(field.listed))
            elif field.parent:
                assert_uniform(
                    [(int(value) - 1) * 5 // SIZE for value in values], set(range(5))
                )
    years = zip(
        *(column(generated, "doctors", c) for c in ("graduation_year", "hire_year"))
    )
    assert all(
        "1980" <= graduation_year <= hire_year <= "2025"
        for graduation_year, hire_year in years
    )
    assert column(generated, "visits", "patient_id") != column(
        generated, "payments", "patient_id"
    )


def test_pairs_are_distinct_and_depend_on_seed_but_not_partitioning(spark):
    columns = {"a": generate.whole(1, 3), "b": generate.unique_within("a")}
    pairs = set(generate.generate_table(spark, columns, 90).collect())
    assert len(pairs) == 90 and all(1 <= pair.b <= 90 for pair in pairs)
    assert (
        set(generate.generate_table(spark, columns, 90, rows_per_task=4).collect())
        == pairs
    )
    assert set(generate.generate_table(spark, columns, 90, seed=1).collect()) != pairs
