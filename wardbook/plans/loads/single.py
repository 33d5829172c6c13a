"""Standalone loads of individual tables.

Here a foreign key is valid if any row of the parent's *source* table has that id. Each `load_`
function writes its table under `target`, or to scratch space if omitted, and returns one row per
source row with its outcome. Reruns with the same target are incremental: only new or changed
batches are loaded.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from wardbook import model
from wardbook.functions.draws import DEFAULT_SEED
from wardbook.functions.values import month_key
from wardbook.model import BATCH_NO, MONEY_TOTAL_TYPE, ROW_SEQ, TABLES
from wardbook.operators.clean import require_columns
from wardbook.operators.constraints import RAW_VALUES
from wardbook.operators.keys import KeyPool
from wardbook.operators.sieve import should_use_bloom_filter
from wardbook.plans.loads import catalogues, events, links, strict
from wardbook.plans.loads.loaded_table import LoadedTable
from wardbook.plans.loads.policy import INSERTED, Delivery, LoadPolicy
from wardbook.session import run_concurrently
from wardbook.sources.catalog import LOAD
from wardbook.sources.lines import Fingerprint
from wardbook.sources.scratch import new_scratch_path, scratch_scope
from wardbook.sources.tables import (
    Source,
    get_batch_fingerprints,
    open_source,
    read_batches,
)


def build_parent_key_pools(
    spark: SparkSession, source: Source, policy: LoadPolicy, target: str | None = None
) -> dict[str, KeyPool]:
    """Build a key pool for each parent table in the source, persisted under `target` if given."""
    tables = open_source(spark, source)

    def build_pool(name: str) -> KeyPool:
        parent_df = require_columns(tables[name], TABLES[name].key)
        if target is None:
            return KeyPool.of(parent_df, *TABLES[name].key)
        partition_col = next(
            (col(c) for c in (BATCH_NO, LOAD) if c in parent_df.columns), lit(0)
        )
        return KeyPool.kept_at(
            f"{target}/pools/{name}", parent_df, *TABLES[name].key, partition_col
        )

    parent_names = list(policy.table.parents)
    return dict(zip(parent_names, run_concurrently(spark, build_pool, parent_names)))


@contextmanager
def delivery_of(
    spark: SparkSession,
    source: Source,
    policy: LoadPolicy,
    batches: Mapping[int, Fingerprint],
    seed: int,
    target: str | None = None,
) -> Iterator[Delivery]:
    """Yield a `Delivery` of the given source batches, valid only inside the `with` block."""
    tables = open_source(spark, source)
    source_df = read_batches(tables, policy.table, list(batches))
    with scratch_scope(spark):
        yield Delivery.of(
            policy,
            source_df,
            batches,
            build_parent_key_pools(spark, tables, policy, target),
            seed,
        )


def load_table(
    spark: SparkSession,
    source: Source,
    policy: LoadPolicy,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
    again: bool = False,
) -> LoadedTable:
    """Load new and changed source batches into the table at `target`.

    Set `again` to also reprocess unchanged batches, e.g. after missing parent rows have arrived.
    """
    tables = open_source(spark, source)
    target_table = LoadedTable(
        spark, policy, target or new_scratch_path(spark, policy.table.name)
    )
    fingerprints = get_batch_fingerprints(tables, policy.table)
    if batches := fingerprints if again else target_table.pending(fingerprints):
        with delivery_of(spark, tables, policy, batches, seed, target) as delivery:
            target_table.load(delivery, list(batches))
            if target:
                _refresh_key_pools(delivery)
    return target_table


def _refresh_key_pools(delivery: Delivery) -> None:
    """Index parent keys after a large load, even if none were sampled, so small loads need not."""
    row_count = sum(batch.size for batch in delivery.batches.values())
    for pool in map(delivery.parents.get, delivery.policy.draws_from):
        if not should_use_bloom_filter(row_count, pool.source):
            pool.number()


def load_doctors(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load doctor files, aborting any file that contains an invalid gender."""
    return load_table(spark, source, strict.DOCTORS_POLICY, target).outcomes()


def load_patients(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load patient files, aborting any file with an invalid gender (`m` and `f` are accepted)."""
    return load_table(spark, source, strict.PATIENTS_POLICY, target).outcomes()


def load_chronic_diseases(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate diagnoses into the disease catalogue, keeping both id and name unique."""
    return load_table(spark, source, catalogues.CHRONIC_DISEASES, target).outcomes()


def load_departments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load departments with new sequential ids, unique codes and a valid head doctor."""
    return load_table(
        spark, source, catalogues.DEPARTMENTS_POLICY, target, seed
    ).outcomes()


def load_appointments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load appointments without repairs.

    A rejected row's outcome is its worst violation: `missing`, `too_long`, `orphan` or `duplicate`.
    """
    return load_table(spark, source, strict.APPOINTMENTS_POLICY, target).outcomes()


def load_visits(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load visits: drop incomplete rows, skip existing ids and remap orphaned patient ids."""
    return load_table(spark, source, events.VISITS_POLICY, target, seed).outcomes()


def load_medical_records(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load medical records, listing each row's repaired columns in `repairs`."""
    return load_table(
        spark, source, events.MEDICAL_RECORDS_POLICY, target, seed
    ).outcomes("repairs")


def load_payments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load the first valid row per payment, enforcing foreign keys and unique transaction ids."""
    return load_table(spark, source, events.PAYMENTS_POLICY, target, seed).outcomes()


def load_doctor_departments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load doctor assignments, imputing hours and remapping orphaned ids and colliding keys."""
    return load_table(
        spark, source, links.DOCTOR_DEPARTMENTS_POLICY, target, seed
    ).outcomes()


def load_doctor_phones(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load doctor phones leniently, replacing invalid or colliding numbers."""
    return load_table(
        spark, source, links.DOCTOR_PHONES_POLICY, target, seed
    ).outcomes()


def load_patient_phones(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load patient phones strictly, dropping numbers that are not exactly 11 digits."""
    return load_table(
        spark, source, links.PATIENT_PHONES_POLICY, target, seed
    ).outcomes()


def load_doctor_workplaces(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load doctor workplaces, suffixing duplicate names for the same doctor."""
    return load_table(
        spark, source, links.DOCTOR_WORKPLACES_POLICY, target, seed
    ).outcomes()


def load_department_equipment(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load equipment lists, skipping existing keys and suffixing duplicate device names."""
    return load_table(
        spark, source, links.DEPARTMENT_EQUIPMENT_POLICY, target, seed
    ).outcomes()


def quarantine_medical_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Classify medical records as accepted or rejected, without imputing any values.

    `reasons` lists the row's violation types alphabetically and is empty for accepted rows.
    """
    target_table = load_table(
        spark, source, strict.build_quarantine_policy(model.MEDICAL_RECORDS), target
    )
    return target_table.outcomes("reason", RAW_VALUES).select(
        ROW_SEQ,
        coalesce("record_id", col(RAW_VALUES)["record_id"]).alias("record_id"),
        (col("outcome") == INSERTED).alias("accepted"),
        strict.extract_error_types("reason").alias("reasons"),
    )


def resume_payment_load(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Simulate crash recovery of a payment load and return totals by month and status.

    The load is interrupted with its last batch staged but not committed, then resumed from persisted
    state alone. All batches are then replayed to check idempotency: the replay must insert nothing.
    """
    policy = events.PAYMENTS_POLICY
    target = new_scratch_path(spark, "payments")
    fingerprints = get_batch_fingerprints(open_source(spark, source), policy.table)
    if batch_numbers := list(fingerprints):
        with delivery_of(spark, source, policy, fingerprints, seed) as delivery:
            interrupted_table = LoadedTable(spark, policy, target)
            interrupted_table.load(delivery, batch_numbers[:-1])
            interrupted_table.prepare(delivery, batch_numbers[-1:])
        with delivery_of(spark, source, policy, fingerprints, seed) as delivery:
            resumed_table = LoadedTable(spark, policy, target)
            resumed_table.load(delivery, list(resumed_table.pending(fingerprints)))
            replay_report_df = resumed_table.load(delivery, batch_numbers)
        if not replay_report_df.filter(col(INSERTED) > 0).isEmpty():
            raise RuntimeError("replaying finished payment batches inserted rows")

    return (
        LoadedTable(spark, policy, target)
        .rows()
        .groupBy(month_key(col("payment_date")).alias("month"), "payment_status")
        .agg(
            count("*").alias("payments"),
            count_distinct("payment_id").alias("distinct_ids"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
            count("department_id").alias("with_department"),
        )
    )
