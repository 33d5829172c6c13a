"""Strict loads with no repairs, used for doctors, patients, appointments and optionally any table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
)

from wardbook import model
from wardbook.model import BATCH_NO, ROW_SEQ, Table
from wardbook.operators.clean import find_domain_violations, coerce_table_columns
from wardbook.operators.constraints import RAW_VALUES, broken_rule, validate_rows
from wardbook.plans.loads.policy import (
    ABORTED,
    BATCHES_PER_PASS,
    Batch,
    LoadPolicy,
    rejected_if_invalid,
    verdict,
)

# Reason code for rows in an aborted batch that did not cause the abort.
BATCH_ABORTED_REASON = "batch:aborted"


def extract_error_types(reason_col: str) -> Column:
    """Return the distinct error types in a row's reason as a sorted, comma-separated string."""
    rules = regexp_extract_all(coalesce(reason_col, lit("")), lit(":([a-z]+)"))
    return array_join(sort_array(array_distinct(rules)), ",")


def _validate_rows(batch: Batch, rows: DataFrame) -> DataFrame:
    parents = {name: pool.source for name, pool in batch.parents.items()}
    validated = validate_rows(rows, batch.table, batch.stored, parents, rows=batch.size)
    return verdict(validated, rejected_if_invalid())


def refuse_faulty_rows(batch: Batch) -> DataFrame:
    """Reject rows that violate a rule, have an orphaned foreign key or duplicate an accepted key."""
    return _validate_rows(batch, batch.rows)


def refuse_batches_with_bad_gender(batch: Batch) -> DataFrame:
    """Abort batches that contain an invalid gender value and validate the rest row by row.

    An invalid value in such a small domain suggests that the file's columns are misaligned.
    """
    table, gender = batch.table, batch.table["gender"]
    raw_values = struct(*table.columns).alias(RAW_VALUES)
    genders = coerce_table_columns(
        batch.rows.select(ROW_SEQ, BATCH_NO, gender.name, raw_values), table
    )
    violations = find_domain_violations(
        genders, gender.name, gender.listed, by=[BATCH_NO]
    )
    invalid_batches = [
        batch_no for (batch_no,) in violations.select(BATCH_NO).distinct().collect()
    ]
    if not invalid_batches:
        return _validate_rows(batch, batch.rows)

    is_aborted = col(BATCH_NO).isin(invalid_batches)
    reason = coalesce(
        concat(lit(f"{gender.name}:"), broken_rule(gender)), lit(BATCH_ABORTED_REASON)
    )
    aborted = genders.filter(is_aborted).withColumns(
        {"outcome": lit(ABORTED), "reason": reason}
    )
    validated = _validate_rows(batch, batch.rows.filter(~is_aborted))
    return validated.unionByName(aborted, allowMissingColumns=True)


def build_quarantine_policy(table: Table) -> LoadPolicy:
    """Build a policy that quarantines invalid rows without imputing values or aborting the batch."""
    fields = tuple(
        replace(field, trim=field.trim or bool(field.listed)) for field in table.fields
    )
    table = replace(table, fields=fields)
    return LoadPolicy(table, refuse_faulty_rows, batches_per_pass=BATCHES_PER_PASS)


DOCTORS_POLICY = LoadPolicy(
    model.DOCTORS, refuse_batches_with_bad_gender, batches_per_pass=BATCHES_PER_PASS
)
PATIENTS_POLICY = LoadPolicy(
    model.PATIENTS, refuse_batches_with_bad_gender, batches_per_pass=BATCHES_PER_PASS
)
APPOINTMENTS_POLICY = replace(
    build_quarantine_policy(model.APPOINTMENTS),
    refusals=(
        ("required", "missing"),
        ("length", "too_long"),
        ("orphan", "orphan"),
        ("duplicate", "duplicate"),
    ),
)
