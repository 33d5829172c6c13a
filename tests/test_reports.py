"""Test the reports and dashboard against hand-computed results for a tiny synthetic dataset."""

from __future__ import annotations

import csv
import os
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from tests import messy_data
from tests.compare import assert_rows, assert_same_rows
from wardbook.plans import dashboard, doctors, finance, operations, patients
from wardbook.plans.wide_table import WIDE_TABLE_SCHEMA

TABLES = {
    "doctors": [
        (
            "doctor_id",
            "first_name",
            "last_name",
            "specialization",
            "rating_avg",
            "salary",
        ),
        (1, "Ama", "Cy", "Heart", "5", "300"),
        (2, "Bo", None, None, "5", "100"),
        (3, "Di", "Eve", "Heart", "2", "50"),
        (4, "Fay", "Gus", "Bones", "9", "700"),
        (1, "Later", "Copy", "Bones", "1", "1"),
    ],
    "patients": [
        ("patient_id", "first_name", "last_name", "gender", "age", "height_cm", "city"),
        (1, "Hal", "Ito", "M", "30", "180", "North"),
        (2, "Jo", "Kim", "f", "40", "-1", "North"),
        (3, "Lu", "Mo", "male", "500", "170", None),
        (4, "Ned", "Ott", None, None, None, None),
    ],
    "departments": [
        ("department_id", "department_name", "current_occupancy", "max_capacity"),
        (1, "Ward", "3", "4"),
        (2, "Ward", "1", "6"),
        (3, None, "5", "4"),
        (4, "Lab", "1", "0"),
    ],
    "doctor_departments": [
        ("doctor_id", "department_id", "workload_hours_week"),
        *(
            (1, 1, "10.5"),
            (1, 2, "20"),
            (1, 1, "99"),
            (2, 3, "7.5"),
            (3, 1, "-1"),
            (9, 4, "5"),
        ),
    ],
    "appointments": [
        ("appointment_id", "doctor_id", "patient_id", "appointment_date"),
        (1, 3, 1, "tbd"),
        (1, 2, 1, "2023-01-05 10:00:00"),
        (2, 1, 1, "2023-04-01 08:00:00"),
        (3, 9, 2, "2023-01-05 09:00:00"),
    ],
    "visits": [
        ("visit_id", "patient_id", "visit_date"),
        *(
            (1, 2, "2023-02-01"),
            (2, 2, "2023-02-01"),
            (3, 1, "2023-02-09"),
            (4, 3, "2023-02-28"),
        ),
        *((4, 3, "2023-01-01"), (5, 1, "2022-12-31")),
    ],
    "medical_records": [
        ("record_id", "patient_id", "doctor_id", "department_id", "record_date"),
        *(
            (1, 1, 1, 3, "2023-01-01"),
            (2, 1, 1, 3, "2023-01-02"),
            (3, 2, 1, 1, "2023-01-02"),
        ),
    ],
    "chronic_diseases": [
        ("disease_name", "patient_id"),
        *(("Gout", 2), ("Gout", 2), ("Ague", 1), ("Ague", 3), ("Pox", None), (None, 1)),
    ],
    # Payment 1's first record is invalid, 2 is duplicated, and 4 arrives late. February has none.
    "payments": [
        (
            "payment_id",
            "department_id",
            "method",
            "amount",
            "payment_date",
            "payment_status",
        ),
        (1, 1, "cash", "-5", "2023-01-10", "completed"),
        (1, 1, " Cash", "10", "2023-01-10", "completed"),
        (2, 2, "online", "20", "2023-03-31 23:59:59", "failed"),
        (2, 2, "online", "999", "2023-03-31", "completed"),
        (3, 3, "online", "40", "2023-03-01", "refunded"),
        (4, 4, "cash", "90", "2023-01-02", "pending"),
    ],
}

JANUARY_5 = datetime(2023, 1, 5, 9)
APRIL_1 = datetime(2023, 4, 1, 8)

EXPECTED_ORDERED = {
    finance.payment_summary: [
        (4, 160, 40.0, datetime(2023, 1, 2), datetime(2023, 3, 31, 23, 59, 59))
    ],
    finance.monthly_revenue: [(2023, 1, 100, 2), (2023, 3, 60, 2)],
    finance.payment_method_summary: [("cash", 2, 100, 50.0), ("online", 2, 60, 30.0)],
    patients.disease_patient_counts: [("Ague", 2), ("Gout", 2)],
    patients.multi_disease_patients: [(2, 2)],
    doctors.top_doctors_by_visits: [
        (1, "Ama Cy", "Heart", 1, 5, 300),
        (2, None, None, 1, 5, 100),
    ],
    patients.top_repeat_patients: [
        (1, "Hal Ito", 30, "male", 2),
        (2, "Jo Kim", 40, "female", 2),
    ],
    operations.department_doctor_counts: [("Ward", 3), (None, 1), ("Lab", 1)],
    patients.new_patients_per_month: [(None, None, 1), (2022, 12, 1), (2023, 2, 2)],
    doctors.top_rated_doctors: [
        (1, 1, "Ama Cy", "Heart", 5),
        (2, 2, None, None, 5),
        (3, 3, "Di Eve", "Heart", 2),
    ],
    operations.department_usage: [(3, None, 2, 1), (1, "Ward", 1, 1)],
}

EXPECTED_UNORDERED = {
    doctors.rating_salary_correlation: [(3, 300 / (6 * 35_000) ** 0.5)],
    doctors.rating_distribution: [(2, 2.5, 1), (5, 5.5, 2)],
    operations.department_utilization: [
        ("Ward", None, 2, 4, 10, 0.4),
        (None, None, 1, 5, 4, 1.25),
    ],
    doctors.workload_by_specialization: [
        ("Heart", 1, 2, 30, 30.0),
        (None, 1, 1, 8, 8.0),
    ],
    patients.patient_demographics: [
        ("gender", "male", 2, 30.0, 175.0, None, None),
        ("gender", "female", 1, 40.0, None, None, None),
        ("gender", None, 1, None, None, None, None),
        ("city", "North", 2, 35.0, 180.0, None, None),
        ("city", None, 2, None, 170.0, None, None),
    ],
    operations.appointment_trends: [
        ("day", date(2023, 1, 5), 2, JANUARY_5),
        ("day", date(2023, 4, 1), 1, APRIL_1),
        ("quarter", date(2023, 1, 1), 2, JANUARY_5),
        ("quarter", date(2023, 4, 1), 1, APRIL_1),
    ],
    finance.revenue_by_department: [("Ward", 30, 25.0), ("Lab", 90, 75.0)],
    finance.revenue_seasonality: [(1, 1, 100.0), (2, 1, 0.0), (3, 1, 60.0)],
}

# The dashboard's four input rows, by column. One department is literally named "All".
DASHBOARD_COLUMN_VALUES = {
    "doctor_id": ["1", "1.0", "2", "NA"],
    "gender": ["female", "female", "male", ""],
    "salary": ["100", "100", "400", "x"],
    "department_name": ["All", "Ward", "Ward", ""],
    "equipment_name": ["Pump", "Pump", "", ""],
    "patient_id": ["1", "2", "2", "3"],
    "disease_name": ["Pox", "Gout", "Pox", "Gout"],
    "severity_level": ["low", "low", "low", "high"],
    "prescription_cost": ["10", "", "30", ""],
    "notes": ['two\nlines, "quoted"', "", "\n\n", "one"],
    "amount": ["5", "7", "", "12"],
    "method": ["online", "cash", "", ""],
    "payment_status": ["completed", "failed", "", "failed"],
    "payment_date": ["2020-01-31", "2020-03-01", "2020-04-01", "2020-01-01"],
}

EXPECTED_PANELS = {
    "file": {"kept": 4, "over_long": 1, "short": 0, "multiline_notes": 2},
    "kpi": {
        **{"employees": 2, "avg_salary": 200, "departments": 2, "female_pct": 50},
        **{"patients": 3, "top_disease": "Gout", "avg_cost": 20, "devices": 1},
        **{
            "total_revenue": 24,
            "avg_transaction": 8,
            "completed_pct": 25,
            "top_method": "cash",
        },
    },
    "rows_by_department": {"Ward": 2, "All": 1},
    "gender_distribution": {"female": 2, "male": 1},
    "avg_salary_by_department": {"All": 100, "Ward": 250},
    "top_diseases": {"Gout": 2, "Pox": 2},
    "severity_distribution": {"low": 3, "high": 1},
    "avg_cost_by_disease": {"Gout": None, "Pox": 20},
    "status_distribution": {"failed": 2, "completed": 1},
    "method_distribution": {"cash": 1, "online": 1},
    "revenue_by_month": {"2020-01": 17, "2020-03": 7, "2020-04": 0},
}


@pytest.fixture(scope="module")
def hospital(tmp_path_factory) -> str:
    def build_records(columns, *rows):
        defaults = {"batch_no": 1, "patient_id": 1}
        return [
            defaults | {"row_seq": i} | dict(zip(columns, row))
            for i, row in enumerate(rows)
        ]

    tables = {name: build_records(*lines) for name, lines in TABLES.items()}
    return messy_data.write(tables, tmp_path_factory.mktemp("hospital"))


@pytest.fixture
def export(tmp_path) -> str:
    rows = zip(
        *(
            DASHBOARD_COLUMN_VALUES.get(name, [""] * 4)
            for name in WIDE_TABLE_SCHEMA.columns
        )
    )
    with (tmp_path / "wide.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [WIDE_TABLE_SCHEMA.columns, *rows, ["9"] * 23 + [""]]
        )
    return str(tmp_path / "wide.csv")


def check_report(spark, hospital, job) -> None:
    assert_rows(
        job(spark, hospital),
        (EXPECTED_ORDERED | EXPECTED_UNORDERED)[job],
        ordered=job in EXPECTED_ORDERED,
    )


@pytest.mark.parametrize("job", EXPECTED_ORDERED | EXPECTED_UNORDERED)
def test_report_returns_expected_rows(spark, hospital, job, side_by_side):
    side_by_side(partial(check_report, spark, hospital))


def collect_panels(df) -> dict:
    panels = {}
    for panel, label, value, text in df.drop("reused").collect():
        panels.setdefault(panel, {})[label] = text or value
    return panels


def test_dashboard_returns_expected_panels(spark, export, tmp_path):
    assert (
        collect_panels(dashboard.run_dashboard(spark, export, f"{tmp_path}/out"))
        == EXPECTED_PANELS
    )
    output_tables = dashboard.open_dashboard(spark, f"{tmp_path}/out")
    charts = (
        output_tables[f"{tab}_charts"].filter("pct IS NOT NULL")
        for tab in dashboard.TABS
    )
    expected_pcts = {
        "female": 200 / 3,
        "male": 100 / 3,
        "low": 75.0,
        "high": 25.0,
        "cash": 50.0,
    }
    expected_pcts |= {"online": 50.0, "failed": 200 / 3, "completed": 100 / 3}
    actual_pcts = [(row.label, row.pct) for df in charts for row in df.collect()]
    assert_same_rows(actual_pcts, list(expected_pcts.items()))


def test_filter_applies_only_to_its_own_tab(spark, export, tmp_path):
    panels = collect_panels(
        dashboard.run_dashboard(spark, export, f"{tmp_path}/out", status="failed")
    )
    assert panels["revenue_by_month"] == {"2020-01": 12, "2020-03": 7}
    assert (panels["kpi"]["completed_pct"], panels["kpi"]["patients"]) == (0, 3)


def test_dashboard_with_missing_or_header_only_file(spark, tmp_path):
    file = tmp_path / "wide.csv"
    with pytest.raises(FileNotFoundError, match="wide.csv"):
        dashboard.run_dashboard(spark, str(file), f"{tmp_path}/out")
    file.write_text(",".join(WIDE_TABLE_SCHEMA.columns))
    panels = collect_panels(
        dashboard.run_dashboard(spark, str(file), f"{tmp_path}/out")
    )
    assert panels == {"file": dict.fromkeys(EXPECTED_PANELS["file"], 0)}


def test_rerun_reuses_typed_table_until_file_changes(spark, export, tmp_path):
    def run(**filters) -> tuple[dict, bool, list]:
        result = dashboard.run_dashboard(spark, str(file), f"{tmp_path}/out", **filters)
        typed_df = dashboard.open_dashboard(spark, f"{tmp_path}/out")[
            WIDE_TABLE_SCHEMA.name
        ]
        return collect_panels(result), result.first().reused, typed_df.inputFiles()

    file = tmp_path / "copy.csv"
    file.write_bytes(Path(export).read_bytes())
    filtered_panels, reused, typed_files = run(method="cheque", gender="other")
    assert not reused and "revenue_by_month" not in filtered_panels
    assert (
        filtered_panels["kpi"]["employees"],
        filtered_panels["kpi"]["total_revenue"],
    ) == (0, None)
    assert run() == (EXPECTED_PANELS, True, typed_files)

    # Preserve the file's size and mtime so that the change is only detectable from its content.
    original_stat = file.stat()
    file.write_bytes(file.read_bytes().replace(b"cash", b"gold"))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    updated_panels, reused, _ = run()
    assert not reused and updated_panels["method_distribution"].keys() == {
        "gold",
        "online",
    }
    options = dashboard.open_dashboard(spark, f"{tmp_path}/out")["filter_options"]
    assert options.filter("choice IN ('cash', 'gold')").first().choice == "gold"
