"""Test that quarantining a large delivery shuffles only the invalid rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.meters import measure_shuffle_bytes
from wardbook.plans.loads import single, single_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_valid_rows_are_not_shuffled(spark):
    notes_expr = (
        "array_join(transform(sequence(1, 7), i -> md5(concat_ws(' ', id, i))), '')"
    )
    source = {
        f"{name}s": spark.range(10).toDF(f"{name}_id") for name in ("patient", "doctor")
    }
    source["appointments"] = spark.range(10_000).selectExpr(
        *(
            "id AS row_seq",
            "1 AS batch_no",
            "IF(id % 100 = 1, id - 1, id) AS appointment_id",
        ),
        *("1L AS doctor_id", "IF(id % 100 = 2, -1, id % 10) AS patient_id"),
        *("'2023-01-01' AS appointment_date", f"{notes_expr} AS notes"),
    )
    results = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.append(single.load_appointments(spark, source))
        )
        < 10**6
    )
    counts_df = results[0].groupBy("outcome").count()
    assert_rows(counts_df, [("inserted", 9800), ("duplicate", 100), ("orphan", 100)])


def test_quarantine_reasons_match_reference_sql(spark, messy):
    result_df = single.quarantine_medical_records(spark, messy)
    assert_matches_sql(result_df, single_sql.QUARANTINED_RECORDS, messy)
