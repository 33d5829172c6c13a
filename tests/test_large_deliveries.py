"""Test that large deliveries shuffle only keys and invalid rows, with unchanged results."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows
from tests.meters import measure_shuffle_bytes
from wardbook.operators.conflicts import find_sequential_conflicts
from wardbook.operators.joins import sparse_join
from wardbook.plans.loads import events, single
from wardbook.sources.tables import Folder

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_sparse_join_matches_left_join_with_null_and_duplicate_keys(frame):
    df = frame("k bigint, v int", [(None, 0), (7, 1), *((k, k) for k in range(100))])
    lookup_a_df = frame(
        "k int, a string", [(7, "x"), (7, "y"), (None, "z"), (500, "w")]
    )
    lookup_b_df = frame("k bigint, b int", [(7, 1), (8, None), (9, 3)])
    expected = (
        df.join(lookup_a_df, "k", "left").join(lookup_b_df, "k", "left").collect()
    )
    assert_rows(
        sparse_join(df, [lookup_a_df, lookup_b_df], "k", 102),
        list(map(tuple, expected)),
    )


def test_composite_keys_do_not_collide_when_concatenated(frame):
    pairs = [
        ("1", "23"),
        ("12", "3"),
        ("1:1", ""),
        ("", "1:1"),
        ("1", None),
        ("1", "23"),
    ]
    df = frame(
        "row_seq bigint, a string, b string", [(n, *p) for n, p in enumerate(pairs)]
    )
    existing_df = frame("a string, b string", [("", "1:1"), ("1", None)])
    assert_rows(
        find_sequential_conflicts(df, existing_df, [["a", "b"]]), [(3, 0), (5, 0)]
    )


def test_valid_payments_are_not_shuffled(spark):
    # Pad timestamps with artificially long fractional seconds so a full-row shuffle is detectable.
    padding_expr = (
        "array_join(transform(sequence(1, 50), i -> string(abs(xxhash64(id, i)))), '')"
    )
    source = {
        f"{name}s": spark.range(10).toDF(f"{name.removeprefix('medical_')}_id")
        for name in ("patient", "appointment", "medical_record", "department")
    }
    source["payments"] = spark.range(4000).selectExpr(
        *(
            "id AS row_seq",
            "1 AS batch_no",
            "IF(id % 100 = 1, id - 1, id) AS payment_id",
        ),
        *(
            "IF(id % 100 = 2, -1, id % 10) AS patient_id",
            "1L AS appointment_id",
            "1L AS record_id",
        ),
        *(
            "1L AS department_id",
            "'cash' AS method",
            "'1' AS amount",
            "'failed' AS payment_status",
        ),
        f"concat('2023-01-01 00:00:00.', {padding_expr}) AS payment_date",
        "string(IF(id % 100 = 4, id - 1, id)) AS transaction_id",
    )
    results = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.append(single.load_payments(spark, source))
        )
        < 10**6
    )
    assert_rows(
        results[0].groupBy("outcome", "patient_redrawn").count(),
        [
            ("inserted", False, 3880),
            ("inserted", True, 40),
            ("dropped", None, 40),
            ("rejected", None, 40),
        ],
    )


def test_rejected_payments_preserve_source_values(spark, messy):
    columns = "row_seq", *events.PAYMENTS_POLICY.table.columns
    rejected_rows = (
        single.load_table(spark, messy, events.PAYMENTS_POLICY)
        .refused()
        .select(*columns)
        .collect()
    )
    source_rows = Folder(spark, messy)["payments"].select(*columns).collect()
    assert rejected_rows and set(rejected_rows) <= set(source_rows)
