"""Test that the database audit finds every violation without shuffling the table name per row."""

from __future__ import annotations

import re

from tests.compare import assert_rows
from wardbook.model import TABLES
from wardbook.plans.loads.database import Database
from wardbook.sources.frames import create_empty_df, create_report_df


def test_counts_duplicate_keys_and_foreign_key_violations_per_table(
    spark, tmp_path, monkeypatch
):
    rows = {
        "doctors": [{"doctor_id": 2}],
        "patients": [{"patient_id": 1}, {"patient_id": 1}],
        "visits": [
            {"visit_id": n, "patient_id": p} for n, p in enumerate([1, 2, 2, None])
        ],
        "patient_phones": [
            {"patient_id": p, "phone": n} for p, n in zip([1, 1, 1, 3], "7787")
        ],
    }
    tables = {
        name: create_empty_df(spark, table.schema) for name, table in TABLES.items()
    }
    tables |= {
        name: create_report_df(spark, rows[name], TABLES[name].schema) for name in rows
    }
    monkeypatch.setattr(Database, "tables", lambda _: tables)
    audit_df = Database(spark, str(tmp_path)).audit()
    expected_counts = dict(zip(rows, [(1, 0, 0), (2, 0, 1), (4, 2, 0), (4, 1, 1)]))
    assert_rows(
        audit_df,
        [(name, 0, 0, *expected_counts.get(name, (0, 0, 0))) for name in TABLES],
    )

    plan = audit_df._jdf.queryExecution().executedPlan().toString()
    id_partitionings = [
        keys for keys in re.findall(r"hashpartitioning\(.*?\)", plan) if "id#" in keys
    ]
    assert id_partitionings and not any(
        "table_name" in keys for keys in id_partitionings
    )
