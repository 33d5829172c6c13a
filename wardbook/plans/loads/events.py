"""Load policies for visits, medical records and payments."""

from __future__ import annotations

from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower

from wardbook import model
from wardbook.functions.values import all_not_null, parse_double
from wardbook.model import (
    BATCH_NO,
    PAYMENT_METHODS,
    ROW_SEQ,
    SEVERITIES,
    PAYMENT_STATUSES,
)
from wardbook.operators.conflicts import CONFLICT_KEY, find_sequential_conflicts
from wardbook.operators.constraints import RAW_VALUES, VIOLATIONS, with_violations
from wardbook.operators.dedup import (
    IS_STORED,
    dedup_keep_first,
    dedup_and_flag_existing,
)
from wardbook.operators.keys import repaired
from wardbook.operators.repair import impute_category, impute_numeric, rekey_collisions
from wardbook.plans.hospital import REQUIRED_COLUMNS
from wardbook.plans.loads.policy import (
    BATCHES_PER_PASS,
    Batch,
    AuditColumn,
    LoadPolicy,
    rejected_if_invalid,
    dropped_if,
    rejected_if_duplicate,
    skipped_if,
    unreplaceable,
    verdict,
)
from wardbook.session import run_concurrently
from wardbook.sources.scratch import materialize

# Range of the random value imputed for an unparseable or negative cost.
IMPUTED_COST_RANGE = (10, 500)

# Payment unique keys in check order: (batch, payment id), payment id, transaction id.
_COPY, _PAYMENT, _TRANSACTION = range(3)


def decide_visits(batch: Batch) -> DataFrame:
    """Keep the first complete row of each new visit and remap orphaned patient ids."""
    key = batch.table.key
    complete_df = materialize(
        batch.complete(*batch.table.columns).select(ROW_SEQ, *key), "complete"
    )
    deduped_df = dedup_and_flag_existing(
        complete_df, batch.rivals(complete_df, key), key
    )
    return batch.decide(
        batch.annotated(deduped_df.select(ROW_SEQ, IS_STORED), batch.relinks()),
        dropped_if(col(IS_STORED).isNull()),
        skipped_if(col(IS_STORED)),
        unreplaceable("patient_id"),
    )


def decide_records(batch: Batch) -> DataFrame:
    """Rekey records whose id already exists, and repair foreign keys, severity and cost."""
    complete_df = batch.complete(*REQUIRED_COLUMNS[batch.table.name]).select(
        ROW_SEQ, "record_id"
    )
    deduped_df = dedup_keep_first(complete_df, ["record_id"])
    rekeyed_df = rekey_collisions(
        deduped_df, batch.stored, "record_id", flag=repaired("record_id")
    )
    fk_columns = [field.name for field in batch.table.foreign_keys]
    df = batch.annotated(rekeyed_df.withColumn("is_first", lit(True)), batch.relinks())

    severity_col = "severity_level"
    cost_col = "prescription_cost"
    is_overflow = parse_double(col(RAW_VALUES)[cost_col]) > 0
    df = impute_category(
        df, severity_col, SEVERITIES, seed=batch.seed, flag=repaired(severity_col)
    )
    df = impute_numeric(
        df,
        cost_col,
        *IMPUTED_COST_RANGE,
        scale=2,
        seed=batch.seed,
        flag=repaired(cost_col),
        unless=is_overflow,
    )
    return batch.decide(
        df,
        dropped_if(col("is_first").isNull()),
        *map(unreplaceable, fk_columns),
        rejected_if_invalid(),
    )


def decide_payments(batch: Batch) -> DataFrame:
    """Keep the first valid row of each new payment whose transaction id is unused.

    A row whose amount overflows passes the initial validation, so its later duplicates are dropped
    before it is rejected. Orphaned patient ids are remapped; orphaned optional keys are set to null.

    Rows are cast once and materialized for both the uniqueness check and the write. All batches are
    checked together: an id already claimed by an earlier row must come from an earlier batch.
    Foreign keys are repaired concurrently, and only conflicting or remapped rows are shuffled in full.
    """

    def validate_payments() -> tuple[DataFrame, DataFrame]:
        df = _cast_and_validate_payments(batch)
        return df, _find_rejected_payments(batch, df, takes=col(VIOLATIONS) == "")

    (typed_df, conflicts_df), remaps_df = run_concurrently(
        batch.rows.sparkSession, call, (validate_payments, batch.relinks)
    )
    if batch.parents["patients"].is_empty():
        # With no patients to sample from, every row is rejected and claims no key.
        conflicts_df = _find_rejected_payments(batch, typed_df, takes=False)
    return verdict(
        batch.with_exceptions(typed_df, conflicts_df, remaps_df),
        dropped_if(~col("is_valid") | (col(CONFLICT_KEY) == _COPY)),
        skipped_if(col(CONFLICT_KEY) == _PAYMENT),
        unreplaceable("patient_id"),
        rejected_if_invalid(),
        rejected_if_duplicate(col(CONFLICT_KEY) == _TRANSACTION, "transaction_id"),
    )


def _cast_and_validate_payments(batch: Batch) -> DataFrame:
    """Cast the rows, add their violations and `is_valid`, and materialize them in `packed` form."""
    is_valid = (
        all_not_null(["payment_id", "patient_id", "payment_date"])
        & col("method").isin(*PAYMENT_METHODS)
        & col("payment_status").isin(*PAYMENT_STATUSES)
        & (coalesce("amount", parse_double(col(RAW_VALUES)["amount"])) >= 0)
    )
    typed_df = with_violations(batch.annotated(), batch.table.fields)
    typed_df = typed_df.withColumn("is_valid", is_valid.eqNullSafe(True))
    return materialize(batch.packed(typed_df), "typed")


def _find_rejected_payments(
    batch: Batch, typed_df: DataFrame, takes: Column | bool
) -> DataFrame:
    return find_sequential_conflicts(
        typed_df.filter(col("is_valid")),
        batch.stored.withColumn(BATCH_NO, lit(None).cast("int")),
        [[BATCH_NO, "payment_id"], ["payment_id"], [lower("transaction_id")]],
        rows=batch.size,
        takes=takes,
        outright=[_COPY],
    )


_PATIENT_REASSIGNED_AUDIT_COLUMN = AuditColumn(
    "patient_redrawn", "boolean", repaired("patient_id"), after="patient_id"
)

VISITS_POLICY = LoadPolicy(
    model.VISITS,
    decide_visits,
    redraws=("patient_id",),
    notes=(_PATIENT_REASSIGNED_AUDIT_COLUMN,),
)

MEDICAL_RECORDS_POLICY = LoadPolicy(
    model.MEDICAL_RECORDS,
    decide_records,
    redraws=("patient_id", "doctor_id", "department_id"),
)

PAYMENTS_POLICY = LoadPolicy(
    model.PAYMENTS,
    decide_payments,
    redraws=("patient_id",),
    clears=("appointment_id", "record_id", "department_id"),
    notes=(_PATIENT_REASSIGNED_AUDIT_COLUMN,),
    batches_per_pass=BATCHES_PER_PASS,
)
