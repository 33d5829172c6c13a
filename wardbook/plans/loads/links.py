"""Load policies for tables with a two-column key: assignments, phones, workplaces, equipment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, lower, when

from wardbook import model
from wardbook.functions.values import (
    all_not_null,
    extract_phone_digits,
    parse_double,
    trim_whitespace,
)
from wardbook.model import BATCH_NO, ROW_SEQ
from wardbook.operators.clean import (
    clean_phones,
    drop_missing,
    filter_valid_phones,
    coerce_table_columns,
)
from wardbook.operators.collisions import fill_unique_phones, redraw_pair_collisions
from wardbook.operators.constraints import RAW_VALUES, check_unique
from wardbook.operators.dedup import (
    IS_STORED,
    dedup_keep_first,
    dedup_non_null_keys,
    dedup_new_records,
)
from wardbook.operators.joins import new_rows_only
from wardbook.operators.keys import repaired
from wardbook.operators.ordering import range_partition_id
from wardbook.operators.repair import impute_numeric
from wardbook.operators.suffixes import suffix_duplicates
from wardbook.plans.loads.policy import (
    BATCHES_PER_PASS,
    REJECTED,
    Batch,
    OutcomeRule,
    AuditColumn,
    LoadPolicy,
    rejected_if_invalid,
    dropped_if,
    rejected_if_duplicate,
    flag_rows,
    skipped_if,
    unreplaceable,
)
from wardbook.sources.scratch import materialize

# Range of the random value imputed for unparseable or negative weekly hours.
IMPUTED_HOURS_RANGE = (10, 60)

_HOURS_COLUMN = "workload_hours_week"


def decide_assignments(batch: Batch) -> DataFrame:
    """Impute hours, remap orphaned ids, and reassign colliding rows to unused key pairs."""
    key_columns = doctor_col, department_col = batch.table.key
    hours = col(_HOURS_COLUMN)
    is_positive = (parse_double(hours) > 0).alias("is_positive")
    df = drop_missing(batch.rows, key_columns).select(
        ROW_SEQ, *key_columns, hours, is_positive
    )
    df = impute_numeric(
        dedup_keep_first(coerce_table_columns(df, batch.table), key_columns),
        _HOURS_COLUMN,
        *IMPUTED_HOURS_RANGE,
        seed=batch.seed,
        flag=repaired(_HOURS_COLUMN),
        unless=col("is_positive"),
    )
    # Hours that are still null overflowed. Those rows will be rejected, so must not claim a key.
    candidates_df = (
        batch.relinked(df)
        .withColumns({name: when(hours.isNotNull(), col(name)) for name in key_columns})
        .withColumn("doctor_unknown", col(repaired(doctor_col)))
        .withColumn("department_unknown", col(repaired(department_col)))
    )
    df = redraw_pair_collisions(
        candidates_df,
        batch.stored,
        *key_columns,
        pools={name: batch.parents[batch.table[name].parent] for name in key_columns},
        seed=batch.seed,
        yields=col("doctor_unknown") | col("department_unknown"),
        rows=batch.size,
    )
    repair_flags = {
        repaired(name): col(name) != col(RAW_VALUES)[name] for name in key_columns
    }
    return batch.decide(
        batch.annotated(df.withColumn("is_first", lit(True))).withColumns(repair_flags),
        dropped_if(col("is_first").isNull()),
        OutcomeRule(REJECTED, hours.isNull(), f"{_HOURS_COLUMN}:oversize"),
        OutcomeRule(REJECTED, ~all_not_null(key_columns), "key:exhausted"),
    )


def decide_doctor_phones(batch: Batch) -> DataFrame:
    """Normalize phones to their last 11 digits and generate new ones if invalid or colliding."""
    key_columns = owner_col, phone_col = batch.table.key
    df = clean_phones(drop_missing(batch.rows, [owner_col]), phone_col)
    df = batch.relinked(
        dedup_non_null_keys(df, [BATCH_NO, *key_columns]).drop(BATCH_NO)
    )
    df = fill_unique_phones(
        df, batch.stored, owner_col, phone_col, seed=batch.seed, rows=batch.size
    )
    df = (
        batch.annotated(df.withColumn("is_first", lit(True)))
        .withColumn("cleaned_phone", extract_phone_digits(col(RAW_VALUES)[phone_col]))
        .withColumn(
            repaired(phone_col), ~col(phone_col).eqNullSafe(col("cleaned_phone"))
        )
    )
    return batch.decide(
        df,
        dropped_if(col("is_first").isNull()),
        unreplaceable(owner_col),
        rejected_if_invalid(),
    )


def decide_patient_phones(batch: Batch) -> DataFrame:
    """Keep only 11-digit phone numbers, skip existing keys and remap orphaned patient ids."""
    key_columns = owner_col, phone_col = batch.table.key
    valid_df = filter_valid_phones(drop_missing(batch.rows, [owner_col]), phone_col)
    deduped_df = dedup_keep_first(valid_df, [BATCH_NO, *key_columns])
    existing_df = batch.rivals(batch.relinked(valid_df), key_columns)
    duplicates_df = check_unique(
        batch.relinked(deduped_df),
        key_columns,
        existing=existing_df,
        carry=[BATCH_NO],
        may_be_hot=False,
    )
    already_loaded = col(IS_STORED) | (col(f"first_{BATCH_NO}") < col(BATCH_NO))
    duplicates_df = duplicates_df.select(ROW_SEQ, already_loaded.alias("came_before"))
    return batch.decide(
        batch.annotated(
            flag_rows(deduped_df, "is_first"), duplicates_df, batch.relinks()
        ),
        dropped_if(col("is_first").isNull()),
        skipped_if(col("came_before") & ~col(repaired(owner_col))),
        unreplaceable(owner_col),
        rejected_if_duplicate(col("came_before").isNotNull()),
    )


def _resolve_owners_and_names(
    batch: Batch, rows: DataFrame, *priority_rules: OutcomeRule
) -> DataFrame:
    """Remap orphaned owner ids and suffix duplicate names; `is_named` is null outside `rows`."""
    owner_col, name_col = batch.table.key
    rows = batch.relinked(rows).withColumns(
        {"_base": col(name_col), "is_named": lit(True)}
    )
    partition_id = range_partition_id(batch.rows, ROW_SEQ, batch.size)
    rows = suffix_duplicates(
        rows, batch.stored, owner_col, name_col, ranges=partition_id
    )
    rows = materialize(
        rows.withColumn(repaired(name_col), col(name_col) != col("_base")), "named"
    )
    is_valid_length = length(name_col) <= batch.table[name_col].max_length
    dedup_key = [owner_col, lower(name_col)]
    new_df = dedup_new_records(
        rows, batch.rivals(rows, dedup_key), dedup_key, among=is_valid_length
    )
    outcomes_df = batch.decide(
        batch.annotated(rows, flag_rows(new_df, "is_free")),
        *priority_rules,
        unreplaceable(owner_col),
        rejected_if_invalid(),
        rejected_if_duplicate(col("is_free").isNull()),
    )
    return outcomes_df.withColumns(
        {
            name_col: when(col("is_named"), col(name_col)),
            "base_name": trim_whitespace(col(RAW_VALUES)[name_col]),
        }
    )


def decide_workplaces(batch: Batch) -> DataFrame:
    """Drop exact duplicates, and suffix names that already exist or collide after trimming."""
    key_columns = batch.table.key
    deduped_df = dedup_keep_first(
        drop_missing(batch.rows.drop(BATCH_NO), key_columns), key_columns
    )
    typed_df = coerce_table_columns(deduped_df, batch.table)
    return _resolve_owners_and_names(
        batch, typed_df, dropped_if(col("is_named").isNull())
    )


def decide_equipment(batch: Batch) -> DataFrame:
    """Skip existing keys. Each row is a separate device, so in-batch duplicates get a suffix."""
    key_columns = batch.table.key
    complete_df = batch.complete(*key_columns)
    return _resolve_owners_and_names(
        batch,
        new_rows_only(complete_df, batch.rivals(complete_df, key_columns), key_columns),
        dropped_if(~all_not_null(col(RAW_VALUES)[name] for name in key_columns)),
        skipped_if(col("is_named").isNull()),
    )


def _unknown(owner: str) -> AuditColumn:
    return AuditColumn(
        f"{owner}_unknown", "boolean", repaired(f"{owner}_id"), after=f"{owner}_id"
    )


DOCTOR_DEPARTMENTS_POLICY = LoadPolicy(
    model.DOCTOR_DEPARTMENTS,
    decide_assignments,
    redraws=("doctor_id", "department_id"),
    notes=(
        AuditColumn("doctor_unknown", "boolean", "doctor_unknown", after=_HOURS_COLUMN),
        AuditColumn(
            "department_unknown", "boolean", "department_unknown", after=_HOURS_COLUMN
        ),
        AuditColumn(
            "hours_drawn", "boolean", repaired(_HOURS_COLUMN), after=_HOURS_COLUMN
        ),
    ),
)

DOCTOR_PHONES_POLICY = LoadPolicy(
    model.DOCTOR_PHONES,
    decide_doctor_phones,
    redraws=("doctor_id",),
    notes=(
        _unknown("doctor"),
        AuditColumn("cleaned_phone", "string", "cleaned_phone", after="doctor_id"),
    ),
    batches_per_pass=BATCHES_PER_PASS,
)

PATIENT_PHONES_POLICY = LoadPolicy(
    model.PATIENT_PHONES,
    decide_patient_phones,
    redraws=("patient_id",),
    notes=(_unknown("patient"),),
    reports_refused=True,
    batches_per_pass=BATCHES_PER_PASS,
)

DOCTOR_WORKPLACES_POLICY = LoadPolicy(
    model.DOCTOR_WORKPLACES,
    decide_workplaces,
    redraws=("doctor_id",),
    notes=(
        _unknown("doctor"),
        AuditColumn("base_name", "string", "base_name", after="doctor_id"),
    ),
    reports_refused=True,
)

DEPARTMENT_EQUIPMENT_POLICY = LoadPolicy(
    model.DEPARTMENT_EQUIPMENT,
    decide_equipment,
    redraws=("department_id",),
    notes=(
        _unknown("department"),
        AuditColumn("base_name", "string", "base_name", after="department_id"),
    ),
    reports_refused=True,
)
