"""Tests for randomized jobs: sampling, foreign key reassignment and synthetic data generation."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import pytest

from tests import messy_data
from tests.compare import assert_rows, assert_uniform, records
from tests.plain_rules import reserve_unique_name, trim
from wardbook.model import PAYMENT_METHODS, PAYMENT_STATUSES
from wardbook.operators import generate
from wardbook.plans import repairs, samples
from wardbook.sources.csv import scan_csv
from wardbook.sources.tables import Folder


def ids(folder: str, table: str, column: str) -> set:
    return {row[column] for row in messy_data.read(folder)[table]} - {None}


def test_sample_returns_ten_source_rows_regardless_of_partitioning(spark, messy):
    rows_by_seq = {
        row["row_seq"]: row for row in messy_data.read(messy)["chronic_diseases"]
    }
    sample = records(samples.sample_rows(spark, messy))
    assert [row["draw_no"] for row in sample] == list(range(1, 11))
    assert len({row["row_seq"] for row in sample}) == 10
    for row in sample:
        assert all(
            rows_by_seq[row["row_seq"]][name] == row[name] for name in list(row)[1:]
        )

    df = Folder(spark, messy)["chronic_diseases"]
    assert (
        records(samples.sample_rows(spark, {"chronic_diseases": df.repartition(7)}))
        == sample
    )
    assert records(samples.sample_rows(spark, messy, seed=1)) != sample
    assert samples.sample_rows(spark, {"chronic_diseases": df.limit(3)}).count() == 3


def test_sampled_patient_diseases_are_uniform_and_saved(spark, messy, empty, tmp_path):
    name_counts = Counter(
        row["disease_name"] for row in messy_data.read(messy)["chronic_diseases"]
    )
    top_names = sorted(
        name_counts.keys() - {None}, key=lambda name: (-name_counts[name], name)
    )[:15]
    links = samples.sample_patient_diseases(
        spark, messy, str(tmp_path / "links")
    ).collect()
    assert sorted(link.draw_no for link in links) == list(range(1, 10_001))
    assert_uniform([link.disease_name for link in links], set(top_names))
    assert_uniform(
        [link.patient_id for link in links], ids(messy, "patients", "patient_id")
    )
    assert scan_csv(spark, str(tmp_path / "links")).count() == 10_000
    assert samples.sample_patient_diseases(spark, empty).isEmpty()


def test_every_payment_gets_an_existing_department(spark, messy):
    rows = sorted(repairs.reassign_payment_departments(spark, messy).collect())
    source_payments = messy_data.read(messy)["payments"]
    assert [row[:3] for row in rows] == [
        (p["row_seq"], p["payment_id"], p["department_id"]) for p in source_payments
    ]
    assert_uniform(
        [row.department_id for row in rows], ids(messy, "departments", "department_id")
    )


def test_incoming_equipment_names_match_sequential_reference(spark, messy):
    used_names, expected = defaultdict(set), []
    for row in messy_data.read(messy)["department_equipment"]:
        department = row["department_id"]
        name = trim(row["equipment_name"])
        if None in (department, name):
            continue
        if row["batch_no"] == 1:
            used_names[department].add(name)
        else:
            expected.append(
                (
                    row["row_seq"],
                    department,
                    name,
                    reserve_unique_name(name, used_names[department]),
                )
            )
    assert_rows(repairs.suffix_duplicate_names(spark, messy), expected)


def test_generated_payments_satisfy_all_constraints(spark, messy, tmp_path):
    rows = sorted(
        samples.generate_test_payments(spark, messy, str(tmp_path / "made")).collect()
    )
    assert [row.payment_id for row in rows] == list(range(1, 401))
    assert {row.patient_id for row in rows} <= ids(messy, "patients", "patient_id")
    assert_uniform(
        [(row.method, row.payment_status) for row in rows],
        set(product(PAYMENT_METHODS, PAYMENT_STATUSES)),
    )
    assert all(
        10 <= row.amount <= 5000 and row.payment_date.year == 2023 for row in rows
    )
    assert len({int(row.transaction_id) for row in rows}) == 400
    expected_csv_rows = [tuple(map(str, row)) for row in rows]
    assert_rows(scan_csv(spark, str(tmp_path / "made")), expected_csv_rows)


def test_unique_pattern_uses_every_value_once_and_raises_when_exhausted(spark):
    columns = {"code": generate.pattern("?-#", unique=True), "n": generate.whole(1, 3)}
    rows = generate.generate_table(spark, columns, 260).collect()
    assert len({row.code for row in rows}) == 260
    assert (
        generate.generate_table(spark, columns, 260, rows_per_task=10).collect() == rows
    )
    with pytest.raises(ValueError, match="only 260 values"):
        generate.generate_table(spark, columns, 261)
