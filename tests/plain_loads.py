"""Brute-force reference implementations of the loads that repair rows, to verify the Spark jobs.

Each function processes one batch in source order and yields `(row, outcome, values)` for the rows
that are not dropped. Where a load picks a random value, the reference checks that the job's value
is allowed and then reuses it; all other expected values are derived deterministically.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from tests import plain_rules as read
from tests.plain_rules import OVERSIZE
from wardbook.model import PAYMENT_METHODS, SEVERITIES, PAYMENT_STATUSES, TABLES

ExpectedOutcomes = Iterator[tuple[dict, str, dict]]

_PARENT_TABLES = {
    "doctor_id": "doctors",
    "patient_id": "patients",
    "department_id": "departments",
    "appointment_id": "appointments",
    "record_id": "medical_records",
}


class World:
    """Track valid parent IDs, the job's output rows by `row_seq`, and the rows stored so far."""

    def __init__(self, parents: dict[str, list[dict]], actual_rows: list[dict]):
        self.known = {
            c: {row[c] for row in parents[t]} - {None}
            for c, t in _PARENT_TABLES.items()
        }
        self.answers = {actual["row_seq"]: actual for actual in actual_rows}
        self.stored: list[dict] = []

    def held(self, *columns: str) -> set:
        return set(map(itemgetter(*columns), self.stored))

    def answer(self, row: dict, column: str) -> object:
        return self.answers[row["row_seq"]][column]

    def drawn(self, row: dict, column: str, allowed: Container) -> object:
        assert self.answer(row, column) in allowed, (row, self.answers[row["row_seq"]])
        return self.answer(row, column)

    def is_unknown(self, row: dict, column: str) -> bool:
        return row[column] not in self.known[column]

    def linked(self, row: dict, column: str) -> int | None:
        if not self.is_unknown(row, column):
            return row[column]
        return self.drawn(row, column, self.known[column] or {None})


def _drop_nulls(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [row for row in rows if all(row[column] is not None for column in columns)]


def _deduplicate_keep_first(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> list[dict]:
    first_by_key = {}
    for row in rows:
        first_by_key.setdefault(key(row), row)
    return list(first_by_key.values())


def _too_long(text: str | None, limit: int) -> bool:
    return len(text or "") > limit


def chronic_diseases(rows: list[dict], world: World) -> ExpectedOutcomes:
    rows = _deduplicate_keep_first(
        _drop_nulls(rows, "disease_id", "disease_name"), lambda row: row["disease_id"]
    )
    existing_ids = world.held("disease_id")
    seen_names = {name.lower() for name in world.held("disease_name")}
    for row in _deduplicate_keep_first(rows, lambda row: row["disease_name"]):
        name = row["disease_name"].lower()
        if row["disease_id"] in existing_ids or name in seen_names:
            yield row, "skipped", {}
            continue
        seen_names.add(name)
        has_name_conflict = name.rstrip(" ") in {
            stored_name.lower().rstrip(" ")
            for stored_name in world.held("disease_name")
        }
        if has_name_conflict or _too_long(row["disease_name"], 100):
            yield row, "rejected", {}
        else:
            yield row, "inserted", {c: row[c] for c in ("disease_id", "disease_name")}


def departments(rows: list[dict], world: World) -> ExpectedOutcomes:
    existing_ids = world.held("department_id")
    yield from (
        (row, "skipped", {}) for row in rows if row["department_id"] in existing_ids
    )
    new_rows = [row for row in rows if row["department_id"] not in existing_ids]
    for new_id, row in enumerate(new_rows, start=max(existing_ids, default=0) + 1):
        name, code, hours = (
            row[c] for c in ("department_name", "department_code", "working_hours")
        )
        code = None if code is None else f"{code}_{new_id}"
        counts = {
            c: read.whole(row[c])
            for c in ("current_occupancy", "max_capacity", "num_staff")
        }
        occupancy, capacity, staff = counts.values()
        emergency = read.boolean(row["emergency_support"])
        if (
            not world.known["doctor_id"]
            or None in (name, code, capacity, staff, emergency)
            or OVERSIZE in counts.values()
            or min(occupancy or 0, capacity - 1, staff) < 0
            or any(map(_too_long, (name, code, hours), (100, 20, 50)))
        ):
            yield row, "rejected", {}
            continue
        head_reassigned = world.is_unknown(row, "doctor_id")
        allowed_head_ids = (
            world.known["doctor_id"] if head_reassigned else {row["doctor_id"]}
        )
        yield row, "inserted", counts | {
            "department_id": new_id,
            "department_name": name,
            "department_code": code,
            "head_doctor_id": world.drawn(row, "head_doctor_id", allowed_head_ids),
            "head_redrawn": head_reassigned,
            "working_hours": hours,
            "emergency_support": emergency,
        }


def visits(rows: list[dict], world: World) -> ExpectedOutcomes:
    valid_rows = [
        row
        for row in _drop_nulls(rows, "visit_id", "patient_id")
        if read.day(row["visit_date"])
    ]
    existing_ids = world.held("visit_id")
    for row in _deduplicate_keep_first(valid_rows, lambda row: row["visit_id"]):
        if row["visit_id"] in existing_ids:
            yield row, "skipped", {}
        elif not world.known["patient_id"]:
            yield row, "rejected", {}
        else:
            yield row, "inserted", {
                "visit_id": row["visit_id"],
                "patient_id": world.linked(row, "patient_id"),
                "patient_redrawn": world.is_unknown(row, "patient_id"),
                "visit_date": read.day(row["visit_date"]),
            }


def _is_valid_amount(text: str | None) -> bool:
    amount = read.parse_decimal(text)
    return (
        read.number(text) > 0
        if amount == OVERSIZE
        else amount is not None and amount >= 0
    )


def medical_records(rows: list[dict], world: World) -> ExpectedOutcomes:
    foreign_keys = ("patient_id", "doctor_id", "department_id")
    valid_rows = [
        row
        for row in _drop_nulls(rows, "record_id", *foreign_keys)
        if read.day(row["record_date"])
    ]
    rows, existing_ids = _deduplicate_keep_first(
        valid_rows, lambda row: row["record_id"]
    ), world.held("record_id")
    max_id = max(existing_ids | {row["record_id"] for row in rows}, default=0)
    for row in rows:
        max_id += row["record_id"] in existing_ids
        diagnosis = read.trim(row["diagnosis"])
        cost = read.parse_decimal(row["prescription_cost"])
        severity = read.category(row["severity_level"])
        repairs = {
            "record_id": row["record_id"] in existing_ids,
            **{column: world.is_unknown(row, column) for column in foreign_keys},
            "severity_level": severity not in SEVERITIES,
            "prescription_cost": not _is_valid_amount(row["prescription_cost"]),
        }
        cost_overflows = cost == OVERSIZE and not repairs["prescription_cost"]
        has_empty_parent = not all(world.known[column] for column in foreign_keys)
        if (
            diagnosis is None
            or _too_long(diagnosis, 255)
            or cost_overflows
            or has_empty_parent
        ):
            yield row, "rejected", {}
            continue
        if repairs["prescription_cost"]:
            cost = world.answer(row, "prescription_cost")
            assert 10 <= cost <= 500
        if repairs["severity_level"]:
            severity = world.drawn(row, "severity_level", SEVERITIES)
        yield row, "inserted", {
            "record_id": max_id if repairs["record_id"] else row["record_id"],
            **{column: world.linked(row, column) for column in foreign_keys},
            "diagnosis": diagnosis,
            "severity_level": severity,
            "prescription_cost": cost,
            "record_date": read.day(row["record_date"]),
            "repairs": ",".join(
                column for column, repaired in repairs.items() if repaired
            ),
        }


def payments(rows: list[dict], world: World) -> ExpectedOutcomes:
    valid_rows = [
        row
        for row in _drop_nulls(rows, "payment_id", "patient_id")
        if read.time(row["payment_date"])
        and read.category(row["method"]) in PAYMENT_METHODS
        and read.category(row["payment_status"]) in PAYMENT_STATUSES
        and _is_valid_amount(row["amount"])
    ]
    existing_ids = world.held("payment_id")
    seen_transaction_ids = {t.lower() for t in world.held("transaction_id") if t}
    for row in _deduplicate_keep_first(valid_rows, lambda row: row["payment_id"]):
        transaction_id = read.trim(row["transaction_id"]) or ""
        amount = read.parse_decimal(row["amount"])
        violates_constraint = (
            amount == OVERSIZE
            or _too_long(transaction_id, 100)
            or transaction_id.lower() in seen_transaction_ids
        )
        if row["payment_id"] in existing_ids:
            yield row, "skipped", {}
        elif violates_constraint or not world.known["patient_id"]:
            yield row, "rejected", {}
        else:
            seen_transaction_ids.update(
                [transaction_id.lower()] if transaction_id else []
            )
            nullable_foreign_keys = ("appointment_id", "record_id", "department_id")
            yield row, "inserted", {
                "payment_id": row["payment_id"],
                "patient_id": world.linked(row, "patient_id"),
                "patient_redrawn": world.is_unknown(row, "patient_id"),
                **{
                    c: None if world.is_unknown(row, c) else row[c]
                    for c in nullable_foreign_keys
                },
                **{c: read.category(row[c]) for c in ("method", "payment_status")},
                "amount": amount,
                "payment_date": read.time(row["payment_date"]),
                "transaction_id": transaction_id or None,
            }


def doctor_departments(rows: list[dict], world: World) -> ExpectedOutcomes:
    key_columns = ("doctor_id", "department_id")
    doctor_ids, department_ids = (world.known[column] for column in key_columns)
    rows, existing_keys = _deduplicate_keep_first(
        _drop_nulls(rows, *key_columns), itemgetter(*key_columns)
    ), world.held(*key_columns)
    actual_keys = [
        tuple(world.answer(row, column) for column in key_columns) for row in rows
    ]
    inserted_keys = [key for key in actual_keys if key != (None, None)]
    final_keys = existing_keys | set(inserted_keys)
    assert len(final_keys) == len(existing_keys) + len(inserted_keys)
    for row, (doctor_id, department_id) in zip(rows, actual_keys):
        hours = read.number(row["workload_hours_week"])
        hours_imputed = hours is None or hours < 0
        unknown_flags = [world.is_unknown(row, column) for column in key_columns]
        keeps_key = (
            not any(unknown_flags)
            and (row["doctor_id"], row["department_id"]) not in existing_keys
        )
        keys_exhausted = (
            not keeps_key
            and doctor_id is None
            and len(final_keys) == len(doctor_ids) * len(department_ids)
        )
        if keys_exhausted or not hours_imputed and round(hours) >= 2**31:
            yield row, "rejected", {}
            continue
        keeps_doctor = (
            keeps_key
            or not unknown_flags[0]
            and any((row["doctor_id"], d) not in final_keys for d in department_ids)
        )
        allowed_hours = range(10, 61) if hours_imputed else {round(hours)}
        yield row, "inserted", {
            "doctor_id": world.drawn(
                row, "doctor_id", {row["doctor_id"]} if keeps_doctor else doctor_ids
            ),
            "department_id": world.drawn(
                row,
                key_columns[1],
                {row["department_id"]} if keeps_key else department_ids,
            ),
            "workload_hours_week": world.drawn(
                row, "workload_hours_week", allowed_hours
            ),
            "doctor_unknown": unknown_flags[0],
            "department_unknown": unknown_flags[1],
            "hours_drawn": hours_imputed,
        }


def doctor_phones(rows: list[dict], world: World) -> ExpectedOutcomes:
    def normalize_phone(row: dict) -> str | None:
        digits = "".join(re.findall("[0-9]", row["entry"] or ""))
        return digits[-11:] if len(digits) >= 11 else None

    seen_keys = world.held("doctor_id", "phone")
    for row in _deduplicate_keep_first(
        _drop_nulls(rows, "doctor_id"),
        lambda r: (r["doctor_id"], normalize_phone(r) or id(r)),
    ):
        if not world.known["doctor_id"]:
            yield row, "rejected", {}
            continue
        doctor_id = world.linked(row, "doctor_id")
        phone = normalize_phone(row)
        if phone is None or (doctor_id, phone) in seen_keys:
            phone = world.answer(row, "phone")
            assert (
                re.fullmatch("01[0-9]{9}", phone)
                and (doctor_id, phone) not in seen_keys
            )
        seen_keys.add((doctor_id, phone))
        yield row, "inserted", {
            "doctor_id": doctor_id,
            "doctor_unknown": world.is_unknown(row, "doctor_id"),
            "cleaned_phone": normalize_phone(row),
            "phone": phone,
        }


def patient_phones(rows: list[dict], world: World) -> ExpectedOutcomes:
    rows = _drop_nulls(rows, "patient_id", "entry")
    valid_rows = [
        row for row in rows if re.fullmatch("[0-9]{11}", read.trim(row["entry"]))
    ]
    existing_keys = world.held("patient_id", "phone")
    seen_keys = world.held("patient_id", "phone")
    for row in _deduplicate_keep_first(
        valid_rows, lambda row: (row["patient_id"], read.trim(row["entry"]))
    ):
        patient_id = world.linked(row, "patient_id")
        phone = read.trim(row["entry"])
        outcome = (
            "rejected"
            if patient_id is None or (patient_id, phone) in seen_keys
            else "inserted"
        )
        seen_keys.add((patient_id, phone))
        yield row, (
            "skipped" if (row["patient_id"], phone) in existing_keys else outcome
        ), {
            "patient_id": patient_id,
            "patient_unknown": world.is_unknown(row, "patient_id"),
            "phone": phone,
        }


def _load_named_entities(
    rows: list[dict],
    world: World,
    parent_entity: str,
    text: str,
    name_column: str,
    skip: bool,
) -> ExpectedOutcomes:
    foreign_key = f"{parent_entity}_id"
    names_by_parent = defaultdict(set)
    existing_keys = world.held(foreign_key, name_column)
    for parent_id, stored_name in existing_keys:
        names_by_parent[parent_id].add(stored_name)
    lowercase_keys = {
        (parent_id, stored_name.lower()) for parent_id, stored_name in existing_keys
    }
    for row in rows:
        parent_id, base_name = world.linked(row, foreign_key), read.trim(row[text])
        values = {
            foreign_key: parent_id,
            f"{parent_entity}_unknown": world.is_unknown(row, foreign_key),
            "base_name": base_name,
        }
        if skip and (row[foreign_key], base_name) in existing_keys:
            yield row, "skipped", values
        elif parent_id is None:
            yield row, "rejected", values
        else:
            values[name_column] = unique_name = read.reserve_unique_name(
                base_name, names_by_parent[parent_id]
            )
            violates_constraint = (
                _too_long(unique_name, 100)
                or (parent_id, unique_name.lower()) in lowercase_keys
            )
            lowercase_keys.add((parent_id, unique_name.lower()))
            yield row, "rejected" if violates_constraint else "inserted", values


def doctor_workplaces(rows: list[dict], world: World) -> ExpectedOutcomes:
    rows = _deduplicate_keep_first(
        _drop_nulls(rows, "doctor_id", "entry"),
        lambda row: (row["doctor_id"], row["entry"]),
    )
    return _load_named_entities(rows, world, "doctor", "entry", "workplace", skip=False)


def department_equipment(rows: list[dict], world: World) -> ExpectedOutcomes:
    rows = _drop_nulls(rows, "department_id", "equipment_name")
    return _load_named_entities(
        rows, world, "department", "equipment_name", "equipment_name", skip=True
    )


REFERENCE_LOADS = {
    load.__name__: load
    for load in (
        *(
            chronic_diseases,
            departments,
            visits,
            medical_records,
            payments,
            doctor_departments,
        ),
        *(doctor_phones, patient_phones, doctor_workplaces, department_equipment),
    )
}


def verify_load(
    table_name: str,
    source_tables: dict,
    actual_rows: list[dict],
    parents: dict | None = None,
) -> list[dict]:
    """Assert that a load's output matches the reference load, and return the stored rows."""
    table = TABLES[table_name]
    world = World(parents or source_tables, actual_rows)
    rows = [row for row in source_tables[table.source] if row.get("kind") == table.kind]
    assert sorted(actual["row_seq"] for actual in actual_rows) == [
        row["row_seq"] for row in rows
    ]
    expected = {}
    for _, batch in groupby(rows, lambda row: row["batch_no"]):
        for row, outcome, values in REFERENCE_LOADS[table_name](list(batch), world):
            expected[row["row_seq"]] = {"outcome": outcome, **values}
            if outcome == "inserted":
                world.stored.append(values)
    for row in rows:
        actual = world.answers[row["row_seq"]]
        defaults = dict.fromkeys(actual) | {
            "row_seq": row["row_seq"],
            "outcome": "dropped",
        }
        assert actual == defaults | expected.get(row["row_seq"], {}), row
    return world.stored
