"""Test that small batches avoid shuffling the stored table or its parents, with the same outcomes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, lower

from tests import messy_data, plain_loads
from tests.compare import records
from tests.meters import count_spark_jobs, measure_shuffle_bytes
from wardbook.model import TABLES
from wardbook.operators import clean, keys, sieve
from wardbook.operators.collisions import redraw_pair_collisions
from wardbook.operators.keys import KeyPool
from wardbook.operators.sieve import apply_bloom_filter
from wardbook.plans.loads import single
from wardbook.plans.loads.database import Database
from wardbook.sources.tables import Folder

HISTORY_ROW_COUNT = 200_000

# Hashed IDs are incompressible, so shuffling them shows up in the shuffle byte metrics.
HASHED_ID_TEMPLATE = "shiftrightunsigned(xxhash64({}), 2)"
OWN = HASHED_ID_TEMPLATE.format("n")
BUSY = HASHED_ID_TEMPLATE.format("0L")
UNKNOWN = "-1L"

# A third of all rows share one hot parent key, and the last rows reference an unknown parent.
OWNER_ID_EXPR = f"CASE WHEN n >= {HISTORY_ROW_COUNT + 8} THEN {UNKNOWN} WHEN n % 3 = 0 THEN {BUSY} ELSE {OWN} END"
PHONE_EXPR = "concat('01', lpad(n * 7919 % 1000000007 % 1000000000, 9, '0')) AS entry"

ROW_EXPRS = {
    "payments": (
        *(
            f"{OWN} AS {name}_id"
            for name in ("payment", "appointment", "record", "department")
        ),
        *(
            f"{OWNER_ID_EXPR} AS patient_id",
            "'cash' AS method",
            "'1' AS amount",
            "'failed' payment_status",
        ),
        *("'2023-01-01' AS payment_date", "md5(string(n)) AS transaction_id"),
    ),
    "appointments": (
        *(
            f"{OWN} AS appointment_id",
            f"{OWN} AS doctor_id",
            f"{OWNER_ID_EXPR} AS patient_id",
        ),
        *("'2023-01-01' AS appointment_date", "'' AS notes"),
    ),
    "doctor_departments": (
        *(
            f"{OWNER_ID_EXPR} AS doctor_id",
            f"{OWN} AS department_id",
            "'20' AS workload_hours_week",
        ),
    ),
    "doctor_phones": (f"{OWNER_ID_EXPR} AS doctor_id", PHONE_EXPR),
    "patient_phones": (f"{OWNER_ID_EXPR} AS patient_id", PHONE_EXPR),
    "doctor_workplaces": (f"{OWNER_ID_EXPR} AS doctor_id", "md5(string(n)) AS entry"),
    "department_equipment": (
        f"{OWNER_ID_EXPR} AS department_id",
        "md5(string(n)) AS equipment_name",
    ),
}

# Of the ten incoming rows, four duplicate stored rows and two reference an unknown parent.
EXPECTED_INSERT_COUNTS = {
    "payments": 6,
    "appointments": 4,
    "patient_phones": 6,
    "department_equipment": 6,
}


@pytest.mark.parametrize("table", ROW_EXPRS)
def test_small_batch_with_duplicates_and_orphans_avoids_full_shuffle(
    spark, tmp_path, configure, table
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def load(num_rows: int) -> None:
        order_exprs = "id AS row_seq", f"IF(id < {HISTORY_ROW_COUNT}, 1, 2) AS batch_no"
        base_df = spark.range(num_rows).selectExpr(*order_exprs, "id AS n")
        is_duplicate = (
            col("n").between(HISTORY_ROW_COUNT, HISTORY_ROW_COUNT + 3).cast("int")
        )
        df = base_df.withColumn(
            "n", col("n") - is_duplicate * HISTORY_ROW_COUNT
        ).selectExpr("*", *ROW_EXPRS[table])
        source = {table: df}
        for name in TABLES[table].parents:
            source[name] = base_df.selectExpr("*", f"{OWN} AS {TABLES[name].key[0]}")
        outcomes.append(getattr(single, f"load_{table}")(spark, source, str(tmp_path)))

    outcomes = []
    load(HISTORY_ROW_COUNT)
    assert (
        measure_shuffle_bytes(spark, lambda: load(HISTORY_ROW_COUNT + 10))
        < HISTORY_ROW_COUNT / 2
    )
    assert outcomes[-1].filter(
        "outcome = 'inserted'"
    ).count() == HISTORY_ROW_COUNT + EXPECTED_INSERT_COUNTS.get(table, 10)


def test_database_updates_patient_key_pool_incrementally(spark, tmp_path):
    def make_df(start: int, stop: int, *exprs: str):
        return spark.range(start, stop).selectExpr(
            "id AS row_seq", "1 AS batch_no", *exprs
        )

    filler_exprs = (
        f"'1' AS {name}" for name in TABLES["patients"].columns[1:] if name != "gender"
    )
    patient_exprs = (
        f"{HASHED_ID_TEMPLATE.format('id')} AS patient_id",
        "'f' AS gender",
        *filler_exprs,
    )
    visit_exprs = (
        "id AS visit_id",
        f"{UNKNOWN} AS patient_id",
        "'2023-01-01' AS visit_date",
    )
    history = {"patients": make_df(0, HISTORY_ROW_COUNT, *patient_exprs)}
    Database(spark, str(tmp_path)).load(history, names=history)

    database = Database(spark, str(tmp_path))
    daily_batch = {
        "patients": make_df(HISTORY_ROW_COUNT, HISTORY_ROW_COUNT + 10, *patient_exprs),
        "visits": make_df(0, 10, *visit_exprs),
    }
    assert (
        measure_shuffle_bytes(
            spark, lambda: database.load(daily_batch, names=daily_batch)
        )
        < HISTORY_ROW_COUNT / 4
    )
    tables = database.tables()
    assert tables["visits"].join(tables["patients"], "patient_id").count() == 10
    assert database.loaded["patients"].key_pool().size == HISTORY_ROW_COUNT + 10


def test_reassigns_rows_of_doctor_with_no_free_department_without_full_shuffle(
    spark, frame
):
    doctors = (
        spark.range(HISTORY_ROW_COUNT)
        .selectExpr("id AS n")
        .selectExpr("n", f"{OWN} AS a")
    )
    stored_df = doctors.selectExpr(
        "a", "explode(IF(n = 0, sequence(0L, 19L), array(0L))) AS b"
    )
    pools = {"a": KeyPool.of(doctors, "a"), "b": KeyPool.of(spark.range(20), "id")}
    assert (pools["a"].size, pools["b"].size) == (HISTORY_ROW_COUNT, 20)
    saturated_doctor_id = doctors.first().a
    reassigned = []
    incoming_df = frame(
        "row_seq long, a long, b long", [(i, saturated_doctor_id, 0) for i in range(3)]
    )

    def resolve_collisions() -> None:
        reassigned.extend(
            redraw_pair_collisions(
                incoming_df, stored_df, "a", "b", pools, rows=3
            ).collect()
        )

    assert measure_shuffle_bytes(spark, resolve_collisions) < HISTORY_ROW_COUNT / 4
    assert len(reassigned) == 3 and all(
        row.a not in (None, saturated_doctor_id) and row.b > 0 for row in reassigned
    )


@pytest.mark.parametrize("name", plain_loads.REFERENCE_LOADS)
def test_bloom_filtering_every_table_preserves_outcomes(
    spark, messy, name, monkeypatch, side_by_side
):
    monkeypatch.setattr(sieve, "_LEAST_BYTES_PER_KEY", 0)

    def check(name):
        outcomes = records(getattr(single, f"load_{name}")(spark, messy))
        assert plain_loads.verify_load(name, messy_data.read(messy), outcomes)

    side_by_side(check)


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 128)
    stored_df = spark.range(100_000).selectExpr("id", "concat('É', id) AS name")
    incoming_df = spark.range(1024).selectExpr(
        "int(id) AS id", "concat('é', id) AS name"
    )
    candidate_ids = {
        row.id
        for row in apply_bloom_filter(
            stored_df, incoming_df, ["id", lower("name")], 1024
        ).collect()
    }
    assert set(range(1024)) < candidate_ids and len(candidate_ids) < 6000


def test_persisted_key_pool_indexes_each_key_once_until_a_partition_changes(
    frame, tmp_path, monkeypatch
):
    indexed_counts = []
    original_numbered = keys._numbered
    monkeypatch.setattr(
        keys,
        "_numbered",
        lambda new_keys: indexed_counts.append(new_keys.count())
        or original_numbered(new_keys),
    )

    def build_slots(*partitions: list) -> dict:
        parent_df = frame(
            "part int, k long",
            [(i, k) for i, partition in enumerate(partitions) for k in partition],
        )
        pool = KeyPool.kept_at(str(tmp_path), parent_df, "k", col("part"))
        slot_by_key = dict(pool.slots.collect())
        assert sorted(slot_by_key.values()) == list(range(pool.size))
        assert slot_by_key.keys() == {
            k for partition in partitions for k in partition
        } - {None}
        return slot_by_key

    initial_slots = build_slots([1, 2, 2, None, 3])
    extended_slots = build_slots([1, 2, 2, None, 3], [3, 4], [5])
    assert (
        initial_slots.items() < extended_slots.items()
        and build_slots([1, 2, 2, None, 3], [3, 4], [5]) == extended_slots
    )
    build_slots([1, 2], [3, 4], [5])
    assert build_slots() == {} and indexed_counts == [3, 2, 5]


def test_payment_load_parses_fields_once_and_runs_few_spark_jobs(
    spark, small, monkeypatch
):
    single.load_payments(spark, small)
    parsed_fields = []
    original_read_field = clean.read_field
    monkeypatch.setattr(
        clean,
        "read_field",
        lambda field: parsed_fields.append(field.name) or original_read_field(field),
    )
    assert count_spark_jobs(spark, lambda: single.load_payments(spark, small)) <= 20
    assert parsed_fields.count("amount") == parsed_fields.count("payment_date") == 1


def test_payments_rejected_for_empty_patients_table_do_not_reserve_keys(spark, small):
    tables = Folder(spark, small)
    valid_fields = {"payment_id": 1, "patient_id": 1, "method": "cash", "amount": "5"}
    valid_fields |= {
        "payment_date": "2023-01-01",
        "payment_status": "pending",
        "transaction_id": "t",
    }
    payments = spark.range(1, 3).selectExpr(
        "id AS row_seq", "CAST(id AS int) AS batch_no"
    )
    source = {name: tables[name].limit(0) for name in TABLES["payments"].parents}
    source["payments"] = payments.withColumns(
        {name: lit(v) for name, v in valid_fields.items()}
    )
    outcomes = single.load_payments(spark, source).select("row_seq", "outcome")
    assert sorted(outcomes.collect()) == [(1, "rejected"), (2, "rejected")]
