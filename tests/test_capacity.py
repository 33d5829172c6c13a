"""Test free slots, double bookings and stays against brute-force and hand-computed results."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_rows, run_sql
from wardbook.plans import capacity, capacity_sql, hospital_sql, stays

BOOKING_SCHEMA = "booking_id long, doctor_id long, department_id long, starts_at string, duration_minutes string"
ADMISSION_SCHEMA = (
    "row_seq long, admission_id long, patient_id long, department_id long, admitted_at string,"
    " discharged_at string"
)
DEPARTMENT_SCHEMA = "department_id long, department_name string, working_hours string, max_capacity string"

# Valid working hours in the messy tables, mapped to (open, close) in minutes since midnight.
WORKING_HOURS = {
    "8 AM - 9 AM": (480, 540),
    "9 AM - 5 PM": (540, 1020),
    "10 PM - 9 AM": (1320, 540),
}


def view(subquery: str, source_dir: str) -> list[dict]:
    return run_sql(f"SELECT * FROM {subquery}", source_dir).to_pylist()


@pytest.mark.parametrize(
    ("as_of", "minutes"),
    [(datetime(2023, 1, 1), 15), (datetime(2023, 1, 3, 8, 20, 7), 70)],
)
def test_earliest_free_slot_matches_brute_force_search(spark, messy, as_of, minutes):
    slot_duration = timedelta(minutes=minutes)
    one_day = timedelta(days=1)
    bookings_by_doctor = defaultdict(list)
    for booking in view(capacity_sql.BOOKINGS, messy):
        bookings_by_doctor[booking["doctor_id"]].append(
            (booking["starts_at"], booking["ends_at"])
        )
    assignments_sql = hospital_sql.first_row_per_key(
        "doctor_id, department_id", "doctor_departments"
    )
    joined_sql = f"(SELECT * FROM {assignments_sql} JOIN {hospital_sql.DEPARTMENTS} USING (department_id))"

    def find_earliest_slot(
        bookings: list[tuple], open_minute: int = 0, close_minute: int = 0
    ) -> datetime | None:
        opens_at = datetime(2022, 12, 1) + timedelta(minutes=open_minute)
        open_duration = timedelta(minutes=(close_minute - open_minute) % 1440)
        while slot_duration <= open_duration:
            for slot_start in sorted({opens_at, as_of, *(end for _, end in bookings)}):
                if (
                    max(opens_at, as_of)
                    <= slot_start
                    <= opens_at + open_duration - slot_duration
                ):
                    if not any(
                        start - slot_duration < slot_start < end
                        for start, end in bookings
                    ):
                        return slot_start
            opens_at += one_day
        return None

    expected, earliest_by_group = [], {}
    for assignment in view(joined_sql, messy):
        free_at = find_earliest_slot(
            bookings_by_doctor[assignment["doctor_id"]],
            *WORKING_HOURS.get(assignment["working_hours"], ()),
        )
        expected.append(
            (assignment["doctor_id"], assignment["department_id"], as_of, free_at)
        )
    for row in sorted(expected, key=lambda row: (row[3] or datetime.max, row[:2])):
        for group_key in (
            ("assignment", *row[:2]),
            ("doctor", row[0]),
            ("department", row[1]),
        ):
            earliest_by_group.setdefault(group_key, (group_key[0], *row))
    assert len({row[3] for row in expected}) > 2
    assert_rows(
        capacity.earliest_free_appointments(spark, messy, as_of, minutes),
        [*earliest_by_group.values()],
    )


@pytest.fixture
def diary(frame):
    """Return a factory for source tables: given bookings, two doctors, one department open 8-9 AM."""
    return lambda *rows: {
        "bookings": frame(
            BOOKING_SCHEMA,
            [
                (i, doctor_id, 1, *interval)
                for i, (doctor_id, *interval) in enumerate(rows)
            ],
        ),
        "doctor_departments": frame(
            "doctor_id long, department_id long", [(1, 1), (2, 1)]
        ),
        "departments": frame(DEPARTMENT_SCHEMA, [(1, "A", "8 AM - 9 AM", "4")]),
    }


def test_slot_may_be_adjacent_to_bookings_but_not_overlap_them_or_pass_closing_time(
    spark, diary
):
    source = diary(
        (1, "2023-05-01 08:00:00", "20"),
        (1, "2023-05-01 08:34:59", "11"),
        (1, "2023-05-01 12:00:07", "1215"),
        (1, "2023-05-02 08:30:07", "15"),
        (2, "2003-05-01 08:00:00", "15"),
        (2, "2023-04-01 08:45:00", str(400 * 24 * 60)),
        (2, "2042-05-01 08:00:00", "15"),
    )
    result_df = capacity.earliest_free_appointments(spark, source, datetime(2023, 5, 1))
    expected = [(1, datetime(2023, 5, 2, 8, 15, 7)), (2, datetime(2024, 5, 5, 8, 45))]
    assert_rows(
        result_df.filter("level = 'assignment'").select("doctor_id", "free_at"),
        expected,
    )


def test_double_bookings_count_only_direct_overlaps_for_same_doctor(spark, diary):
    source = diary(
        (1, "2023-05-01 08:00:00", "30"),
        (1, "2023-05-01 08:20:00", "20"),
        (1, "2023-05-01 08:30:00", "30"),
        (1, "2023-05-01 09:00:00", "10"),
        (2, "2023-05-01 08:00:00", "90"),
    )
    result_df = capacity.double_bookings(spark, source).select("booking_id", "clashes")
    assert_rows(result_df, [(0, 1), (1, 2), (2, 1)])


@pytest.fixture
def wards(frame):
    rows = [
        # Patient 2 transfers from A to B on the 3rd, although A records the discharge on the 5th.
        (1, 2, 1, "2023-01-01 12:00:00", "2023-01-05 12:00:00"),
        (2, 2, 2, "2023-01-03 12:00:00", None),
        (2, 2, 2, "2023-01-03 12:00:00", "2023-01-04 00:00:00"),
        (2, 2, 2, "2023-01-03 12:00:00", "2023-01-02 00:00:00"),
        # Patient 2 is readmitted after exactly 720 hours and has not been discharged.
        (3, 2, 3, "2023-02-03 00:00:00", None),
        # Two walk-in patients share a patient ID and have overlapping stays.
        (4, 1, 1, "2023-01-01 08:00:00", "2023-01-03 08:00:00"),
        (5, 1, 1, "2023-01-02 08:00:00", "2023-01-03 08:00:00"),
        # Patient 3 has a zero-length stay, followed by a stay in an unknown department.
        (6, 3, 2, "2023-01-04 09:00:00", "2023-01-04 09:00:00"),
        (7, 3, 9, "2023-01-05 09:00:00", None),
    ]
    departments = [(1, "A", None, "4"), (2, "B", None, "0"), (3, "C", None, "2")]
    return {
        "admissions": frame(
            ADMISSION_SCHEMA, [(i, *row) for i, row in enumerate(rows)]
        ),
        "departments": frame(DEPARTMENT_SCHEMA, departments),
    }


def test_transfer_moves_occupancy_between_departments(spark, wards):
    expected = [
        (1, date(2023, 1, 1), 2, 0, 2),
        (1, date(2023, 1, 2), 1, 0, 3),
        (1, date(2023, 1, 3), 0, 3, 0),
        *((1, date(2023, 1, 4) + timedelta(days), 0, 0, 0) for days in range(31)),
        (2, date(2023, 1, 3), 1, 0, 1),
        (2, date(2023, 1, 4), 1, 2, 0),
        *((2, date(2023, 1, 5) + timedelta(days), 0, 0, 0) for days in range(30)),
        (3, date(2023, 2, 3), 1, 0, 1),
    ]
    assert_rows(stays.daily_patient_turnover(spark, wards), expected)


def test_hospital_spell_is_attributed_to_discharging_department(spark, wards):
    assert_rows(
        stays.stay_length_and_readmissions(spark, wards), [(2, 2, 1, 1.25, 1, 50.0)]
    )
