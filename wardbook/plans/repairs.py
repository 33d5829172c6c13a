"""Standalone repairs, each run over a full source table to preview its changes.

When a repair needs an existing table, batch 1 is the existing data and later batches are incoming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardbook import model
from wardbook.functions.draws import DEFAULT_SEED
from wardbook.model import BATCH_NO, ROW_SEQ
from wardbook.operators import repair
from wardbook.operators.clean import drop_missing
from wardbook.operators.keys import KeyPool, reassign_fk
from wardbook.operators.suffixes import suffix_duplicates
from wardbook.plans.hospital import HospitalViews
from wardbook.sources.tables import Source


def _split_existing_and_incoming(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter(col(BATCH_NO) == 1), rows.filter(col(BATCH_NO) > 1)


def assign_sequential_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign consecutive IDs to incoming visits in source order, after the highest existing ID."""
    existing, incoming = _split_existing_and_incoming(
        HospitalViews(spark, source).rows(model.VISITS, "visit_id")
    )
    incoming = incoming.select(ROW_SEQ, col("visit_id").alias("old_visit_id"))
    return repair.assign_sequential_ids(incoming, existing, "visit_id")


def suffix_duplicate_names(spark: SparkSession, source: Source) -> DataFrame:
    """Make incoming equipment names unique per department using the smallest unused suffix."""
    key_cols = model.DEPARTMENT_EQUIPMENT.key
    equipment = drop_missing(
        HospitalViews(spark, source).rows(model.DEPARTMENT_EQUIPMENT, *key_cols),
        key_cols,
    )
    existing, incoming = _split_existing_and_incoming(equipment)
    incoming = incoming.select(
        ROW_SEQ,
        "department_id",
        col("equipment_name").alias("base_name"),
        "equipment_name",
    )
    return suffix_duplicates(incoming, existing, *key_cols)


def reassign_payment_departments(
    spark: SparkSession,
    source: Source,
    seed: int = DEFAULT_SEED,
    only_null: bool = False,
) -> DataFrame:
    """Replace each payment's department with one sampled uniformly from existing departments."""
    tables = HospitalViews(spark, source).tables
    payments = tables["payments"].select(
        ROW_SEQ,
        "payment_id",
        col("department_id").alias("old_department_id"),
        "department_id",
    )
    departments = KeyPool.of(tables["departments"], "department_id")
    return reassign_fk(
        payments, "department_id", departments, seed=seed, only_null=only_null
    )
