"""Load policies for the disease catalogue and the departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, lower, rtrim

from wardbook import model
from wardbook.model import ROW_SEQ
from wardbook.operators.dedup import (
    dedup_alternate_keys,
    dedup_keep_first,
    dedup_new_records,
)
from wardbook.operators.joins import new_rows_only
from wardbook.operators.keys import repaired
from wardbook.operators.repair import assign_sequential_ids
from wardbook.plans.loads.policy import (
    Batch,
    AuditColumn,
    LoadPolicy,
    rejected_if_invalid,
    dropped_if,
    rejected_if_duplicate,
    flag_rows,
    skipped_if,
    unreplaceable,
)


def decide_diseases(batch: Batch) -> DataFrame:
    """Deduplicates disease findings into a catalogue in which both id and name are unique."""
    id_column, name_column = batch.table.columns
    complete_df = batch.complete(id_column, name_column)
    deduped_df = dedup_keep_first(
        dedup_keep_first(complete_df, [id_column]), [name_column]
    )
    # Ignore case and trailing spaces when comparing names.
    name_key = [lower(rtrim(name_column))]
    name_conflicts_df = batch.rivals(complete_df, name_key)
    conflicts_df = name_conflicts_df.union(batch.rivals(complete_df, [id_column]))
    new_df = dedup_alternate_keys(complete_df, conflicts_df, id_column, name_column)
    has_valid_length = length(name_column) <= batch.table[name_column].max_length
    accepted_df = dedup_new_records(
        new_df, name_conflicts_df, name_key, among=has_valid_length
    )
    return batch.decide(
        batch.annotated(
            flag_rows(deduped_df, "is_first"),
            flag_rows(new_df, "is_new"),
            flag_rows(accepted_df, "is_free"),
        ),
        dropped_if(col("is_first").isNull()),
        skipped_if(col("is_new").isNull()),
        rejected_if_invalid(),
        rejected_if_duplicate(col("is_free").isNull(), name_column),
    )


def decide_departments(batch: Batch) -> DataFrame:
    """Skips existing ids, renumbers new rows, and samples a head doctor where none is known."""
    rows = batch.rows.select(ROW_SEQ, "department_id", "department_code")
    key = batch.table.key
    new_df = new_rows_only(rows, batch.rivals(rows, key), key)
    renumbered_df = assign_sequential_ids(
        new_df, batch.stored, "department_id", ROW_SEQ, "department_code"
    )
    return batch.decide(
        batch.annotated(renumbered_df.withColumn("is_new", lit(True)), batch.relinks()),
        skipped_if(col("is_new").isNull()),
        unreplaceable("head_doctor_id"),
        rejected_if_invalid(),
    )


CHRONIC_DISEASES = LoadPolicy(model.CHRONIC_DISEASES, decide_diseases)

DEPARTMENTS_POLICY = LoadPolicy(
    model.DEPARTMENTS,
    decide_departments,
    redraws=("head_doctor_id",),
    notes=(
        AuditColumn(
            "head_redrawn",
            "boolean",
            repaired("head_doctor_id"),
            after="head_doctor_id",
        ),
    ),
)
