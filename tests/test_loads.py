"""Compare table loads row by row with a reference implementation, and test restarts and reloads."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

from tests import messy_data, plain_loads, plain_quarantine
from tests.compare import assert_rows, records
from wardbook.errors import MissingColumnsError
from wardbook.model import TABLES
from wardbook.plans import finance
from wardbook.plans.loads import events, links, single, strict
from wardbook.plans.loads.database import (
    POLICIES,
    Database,
    load_csv_delivery,
    load_database,
    load_without_repairs,
)
from wardbook.plans.loads.loaded_table import LoadedTable
from wardbook.plans.loads.policy import Delivery
from wardbook.sources.catalog import create_tables
from wardbook.sources.csv import scan_csv
from wardbook.sources.tables import (
    Fingerprint,
    Folder,
    get_batch_fingerprints,
    read_feed,
)


@pytest.mark.parametrize("name", plain_loads.REFERENCE_LOADS)
def test_load_matches_reference(spark, messy, name, side_by_side):
    def check(name):
        outcomes = records(getattr(single, f"load_{name}")(spark, messy))
        assert plain_loads.verify_load(name, messy_data.read(messy), outcomes)

    side_by_side(check)


@pytest.mark.parametrize(
    "name", ["patients", "chronic_diseases", "appointments", "visits"]
)
def test_reloading_committed_batches_inserts_nothing(
    spark, small, tmp_path, name, side_by_side
):
    def check(name):
        load = partial(
            single.load_table, spark, small, POLICIES[name], str(tmp_path / name)
        )
        stored = [tuple(row) for row in load().rows().collect()]
        reloaded = load(again=True)
        assert stored and reloaded.report().filter("batch_no = 1").count() == 2
        assert_rows(reloaded.rows(), stored)

    side_by_side(check)


def test_create_tables_rejects_different_location_for_existing_database(
    spark, tmp_path
):
    for _ in range(2):
        create_tables(spark, "claimed", [TABLES["visits"]], str(tmp_path / "first"))
    with pytest.raises(ValueError, match="does not show the table"):
        create_tables(spark, "claimed", [TABLES["visits"]], str(tmp_path / "second"))


def verify_database(database: Database, source: dict) -> dict[str, list[dict]]:
    """Verify each load with repairs against the stored parent tables and return all stored tables."""
    stored = {name: records(df) for name, df in database.tables().items()}
    for name in plain_loads.REFERENCE_LOADS:
        extra_columns = ["repairs"] if name == "medical_records" else []
        outcomes = records(database.loaded[name].outcomes(*extra_columns))
        assert len(plain_loads.verify_load(name, source, outcomes, stored)) == len(
            stored[name]
        )
    return stored


def test_database_load_resumes_after_missing_input(spark, small, tmp_path):
    tables = Folder(spark, small)
    target = str(tmp_path / "database")
    incomplete = {
        name: tables[name]
        for name in messy_data.TABLE_SCHEMAS
        if name != "medical_records"
    }
    with pytest.raises(KeyError, match="medical_records"):
        load_database(spark, incomplete, target, "resumed")
    assert spark.table("resumed.visits").count() > 0
    assert spark.table("resumed.payments").count() == 0

    audit = records(load_database(spark, small, database="resumed"))

    database = Database(spark, target)
    source = messy_data.read(small)
    stored = verify_database(database, source)
    assert len(audit) == len(TABLES)
    for audit_row in audit:
        table = TABLES[audit_row["table_name"]]
        assert audit_row["rows_read"] == sum(
            r.get("kind") == table.kind for r in source[table.source]
        )
        assert audit_row["rows_stored"] == len(stored[table.name]) > 0
        assert audit_row["rows_stored"] == spark.table(f"resumed.{table.name}").count()
        assert audit_row["broken_references"] == audit_row["repeated_keys"] == 0
    summary = finance.payment_summary(spark, database.tables()).first()
    assert summary.total_revenue == sum(
        payment["amount"] for payment in stored["payments"]
    )


def test_database_without_doctors_or_patients_rejects_orphan_rows(spark, tmp_path):
    source = {name: rows[:20] for name, rows in messy_data.tables(seed=2).items()}
    source |= {"doctors": [], "patients": [], "departments": source["departments"][:8]}
    database = Database(spark, str(tmp_path / "database"))
    database.load(messy_data.write(source, tmp_path / "source"))
    stored = verify_database(database, source)
    assert {name for name, rows in stored.items() if rows} == {"chronic_diseases"}


def test_resumed_payment_load_matches_uninterrupted_load(spark, small):
    stored = plain_loads.verify_load(
        "payments", messy_data.read(small), records(single.load_payments(spark, small))
    )
    groups = {}
    for payment in stored:
        key = f"{payment['payment_date']:%Y-%m}", payment["payment_status"]
        groups.setdefault(key, []).append(payment)
    expected = [
        (
            *key,
            len(group),
            len(group),
            sum(payment["amount"] for payment in group),
            sum(payment["department_id"] is not None for payment in group),
        )
        for key, group in groups.items()
    ]
    assert_rows(single.resume_payment_load(spark, small), expected)


def test_uncommitted_batch_is_invisible_and_stale_commit_is_rejected(
    spark, messy, tmp_path
):
    tables = Folder(spark, messy)
    feed = read_feed(tables, events.VISITS_POLICY.table)
    batches = get_batch_fingerprints(tables, events.VISITS_POLICY.table)
    parent_pools = single.build_parent_key_pools(spark, tables, events.VISITS_POLICY)
    first, second = (
        LoadedTable(spark, events.VISITS_POLICY, str(tmp_path)) for _ in range(2)
    )

    prepared = first.prepare(
        Delivery.of(events.VISITS_POLICY, feed, batches, parent_pools, seed=1), [1]
    )
    assert (
        second.rows().count()
        == second.refused().count()
        == second.report().count()
        == 0
    )
    assert list(second.pending(batches)) == [1, 2, 4]

    first.commit(prepared)
    assert second.rows().count() == second.report().first().inserted > 0
    assert list(second.pending(batches)) == [2, 4]
    assert list(second.pending({1: Fingerprint(batches[1].size, "other")})) == [1]
    with pytest.raises(FileExistsError):
        second.commit(prepared)


def test_report_and_rejects_reconcile_with_source_and_reload_adds_no_rows(
    spark, messy, tmp_path
):
    loaded = single.load_table(spark, messy, links.PATIENT_PHONES_POLICY, str(tmp_path))
    outcome_counts = Counter(
        (r["batch_no"], r["outcome"]) for r in records(loaded.outcomes("batch_no"))
    )
    for report_row in records(loaded.report()):
        counts = [
            report_row[name] for name in ("inserted", "dropped", "skipped", "rejected")
        ]
        assert sum(counts) == report_row["rows_read"]
        assert (
            report_row["inserted"]
            == outcome_counts[report_row["batch_no"], "inserted"]
            >= report_row["repaired"]
            > 0
        )

    source_by_seq = {row["row_seq"]: row for row in messy_data.read(messy)["contacts"]}
    for row in records(loaded.refused()):
        assert row["reason"]
        assert row["phone"] == source_by_seq[row["row_seq"]]["entry"]

    count_before = loaded.rows().count()
    single.load_table(spark, messy, links.PATIENT_PHONES_POLICY, str(tmp_path))
    assert loaded.report().count() == 3
    single.load_table(
        spark, messy, links.PATIENT_PHONES_POLICY, str(tmp_path), again=True
    )
    assert (loaded.report().count(), loaded.rows().count()) == (6, count_before)


def test_aborted_batch_reports_invalid_genders_and_loads_once_corrected(
    spark, tmp_path
):
    def make_source(*genders):
        rows = [
            {
                "row_seq": i,
                "batch_no": 1 if i < 3 else 2,
                "doctor_id": i,
                "gender": gender,
            }
            for i, gender in enumerate(genders)
        ]
        return {
            "doctors": spark.createDataFrame(
                messy_data.build_arrow_table("doctors", rows)
            )
        }

    loaded = single.load_table(
        spark,
        make_source("Male", "M", None, "male"),
        strict.DOCTORS_POLICY,
        str(tmp_path),
    )
    assert_rows(loaded.bad_genders(), [(1, "M", 1), (1, None, 1)])
    assert_rows(loaded.rows().select("doctor_id"), [(3,)])

    corrected = make_source("Male", "Male", "Female", "male")
    outcomes = single.load_doctors(spark, corrected, str(tmp_path))
    assert_rows(
        outcomes.select("row_seq", "outcome"), [(i, "inserted") for i in range(4)]
    )
    assert_rows(loaded.rows().select("doctor_id"), [(0,), (1,), (2,), (3,)])


def write_people(folder, table: str, gender_by_id: dict[int, str]) -> None:
    """Write a CSV file with the given IDs and genders, filling all other columns with 1."""
    other_columns = [name for name in TABLES[table].columns[1:] if name != "gender"]
    lines = [[*TABLES[table].key, "gender", *other_columns]]
    lines += [
        [str(person_id), gender, *"1" * len(other_columns)]
        for person_id, gender in gender_by_id.items()
    ]
    folder.mkdir(exist_ok=True)
    (folder / f"{table}.csv").write_text("\n".join(map(",".join, lines)))


def test_changed_file_with_same_name_and_size_is_loaded(spark, tmp_path, monkeypatch):
    folder = tmp_path / "in"
    target = str(tmp_path / "doctors")
    for ids in ((1, 2), (3, 4)):
        write_people(folder, "doctors", dict.fromkeys(ids, "male"))
        outcomes = single.load_doctors(spark, str(folder), target)
        assert_rows(
            outcomes.select("doctor_id", "outcome"), [(i, "inserted") for i in ids]
        )

    monkeypatch.setattr(
        Folder, "records", lambda *_: pytest.fail("an unchanged file was parsed")
    )
    loaded = single.load_table(spark, str(folder), strict.DOCTORS_POLICY, target)
    assert (loaded.rows().count(), loaded.report().count()) == (4, 2)


def test_medical_records_load_is_idempotent(spark, small, tmp_path):
    load = partial(
        single.load_table, spark, small, events.MEDICAL_RECORDS_POLICY, str(tmp_path)
    )
    assert load().rows().count() == load().rows().count() > 0


def test_csv_deliveries_load_incrementally(spark, tmp_path):
    folder = tmp_path / "in"
    target = tmp_path / "database"

    def load():
        return load_csv_delivery(spark, str(folder), str(target)).drop("batch_no")

    write_people(folder, "patients", {i: f"odd {i}" for i in range(50)})
    assert {row.outcome for row in load().collect()} == {"aborted"}
    (report_path,) = target.glob("patients/data/*/bad_genders")
    invalid_genders_df = scan_csv(spark, str(report_path)).select("gender")
    assert_rows(invalid_genders_df, [(f"odd {i}",) for i in range(50)])

    write_people(folder, "patients", {7: "f"})
    visits_csv = "visit_date,visit_id,patient_id\n2023-01-01,5.0,7\n2023-01-01,6"
    (folder / "visits.csv").write_text(visits_csv)
    expected = [
        ("patients", 1, False, "inserted", 7),
        ("visits", 1, False, "inserted", 5),
        ("visits", 2, True, "dropped", None),
    ]
    assert_rows(load(), expected)
    assert_rows(load(), [])


def test_load_without_repairs_matches_reference(spark, tmp_path):
    # Make most parent references valid so that many rows reach the key uniqueness checks.
    source = messy_data.tables(seed=3)
    target = str(tmp_path / "database")
    for i, row in enumerate(source["departments"]):
        row |= {
            "department_code": f" D{i % 15}" if i % 2 else f"d{i % 15}",
            "doctor_id": None,
        }
    for i, row in enumerate(source["payments"][100:]):
        row |= dict.fromkeys(["appointment_id", "record_id"]) | {
            "transaction_id": f"T{i % 70}"
        }
    folder = messy_data.write(source, tmp_path / "source")
    expected = plain_quarantine.reference_validation_results(source)
    assert {row[0] for row in expected if row[3] == "duplicate"} >= {
        "payments",
        "departments",
    }

    patients_result = load_without_repairs(spark, folder, target, tables=["patients"])
    assert_rows(patients_result, [row for row in expected if row[0] == "patients"])
    assert_rows(load_without_repairs(spark, folder, target), expected)
    stored = Database(spark, target, repair=False).tables()
    assert sum(df.count() for df in stored.values()) == sum(row[2] for row in expected)


def test_payments_without_repairs_preserve_source_values(spark, messy):
    loaded = single.load_table(
        spark, messy, strict.build_quarantine_policy(TABLES["payments"])
    )
    source_by_seq = {row["row_seq"]: row for row in messy_data.read(messy)["payments"]}
    inserted = records(loaded.outcomes().filter("outcome = 'inserted'"))
    for row in inserted:
        for column in ("patient_id", "appointment_id", "record_id", "department_id"):
            assert row[column] == source_by_seq[row["row_seq"]][column]
    transaction_ids = [
        row["transaction_id"].lower() for row in inserted if row["transaction_id"]
    ]
    assert len(set(transaction_ids)) == len(transaction_ids) > 0


def test_load_fails_on_missing_input_and_lists_all_missing_columns(
    spark, messy, tmp_path
):
    with pytest.raises(FileNotFoundError, match="visits"):
        single.load_visits(spark, str(tmp_path))
    missing_keys_df = Folder(spark, messy)["doctor_departments"].drop(
        "doctor_id", "department_id"
    )
    with pytest.raises(MissingColumnsError, match="doctor_id, department_id"):
        single.load_doctor_departments(spark, {"doctor_departments": missing_keys_df})


def test_missing_optional_payment_columns_read_as_null(spark, messy):
    optional_columns = TABLES["payments"].omittable
    payments = Folder(spark, messy)["payments"]
    feed = read_feed({"payments": payments.drop(*optional_columns)}, TABLES["payments"])
    assert feed.dtypes == payments.dtypes
    assert_rows(feed.select(*optional_columns).distinct(), [(None,) * 4])


def test_rejected_payment_can_be_inserted_by_later_batch_in_same_run(spark, small):
    cases = [
        (1, 1, "A", "inserted"),
        (1, 2, "a", "rejected"),
        (2, 1, "B", "skipped"),
        (2, 2, "B", "inserted"),
        (3, 2, "C", "skipped"),
        (3, 3, "b", "rejected"),
    ]
    columns = "batch_no", "payment_id", "transaction_id"
    valid_fields = {
        "patient_id": 1,
        "method": "cash",
        "amount": "1",
        "payment_status": "failed",
    }
    valid_fields["payment_date"] = "2023-01-01"
    rows = [
        valid_fields | dict(zip(columns, case), row_seq=i)
        for i, case in enumerate(cases)
    ]
    payments = spark.createDataFrame(messy_data.build_arrow_table("payments", rows))
    outcomes = single.load_payments(
        spark, {**Folder(spark, small), "payments": payments}
    )
    assert_rows(
        outcomes.select("row_seq", "outcome"), [(i, c[-1]) for i, c in enumerate(cases)]
    )
