"""Visit and treatment streaming jobs: daily attendance and emergency department load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when

from wardbook.model import MEDICAL_RECORDS, ROW_SEQ, VISITS
from wardbook.plans.hospital import HospitalViews, filter_valid_events
from wardbook.sources.commits import MergeTable
from wardbook.sources.scratch import new_scratch_path
from wardbook.sources.tables import Source, open_source
from wardbook.streaming.runtime import (
    DEFAULT_INCREMENTS,
    StreamingJob,
    read_inbox_stream,
    deduplicate_stream,
    foreach_micro_batch,
)


def daily_visits(spark: SparkSession, inbox: str, target: str) -> StreamingJob:
    """Build a job that tracks the visit count and exact distinct patient count per day.

    Distinct counts are not additive, so (date, patient) pairs are also stored, and each
    micro-batch counts only the pairs not seen before.
    """
    attendance_keys = ["visit_date", "patient_id"]
    attendance_table = MergeTable(
        spark,
        f"{target}/attendance",
        "visit_date date, patient_id bigint, first_seen bigint",
        keys=attendance_keys,
        combine={"first_seen": F.min("first_seen")},
    )
    daily_counts_table = MergeTable(
        spark,
        f"{target}/days",
        "visit_date date, visits bigint, patients bigint",
        keys=["visit_date"],
        combine={"visits": F.sum("visits"), "patients": F.sum("patients")},
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        visit_dates = [
            day for (day,) in batch_df.select("visit_date").distinct().collect()
        ]
        attendance_df = batch_df.withColumn("first_seen", lit(batch_id).cast("bigint"))
        attendance_table.merge(
            batch_id, attendance_df, within=col("visit_date").isin(visit_dates)
        )
        new_attendance_df = (
            attendance_table.touched_by(batch_id)
            .filter(col("first_seen") == batch_id)
            .withColumn("patients", lit(1))
        )
        visit_counts_df = batch_df.withColumn("visits", lit(1))
        daily_counts_table.merge(
            batch_id,
            visit_counts_df.unionByName(new_attendance_df, allowMissingColumns=True),
        )

    deduplicated_df = deduplicate_stream(
        filter_valid_events(read_inbox_stream(spark, inbox, VISITS), VISITS), VISITS.key
    )
    writer = foreach_micro_batch(
        deduplicated_df.select(*attendance_keys), f"{target}/progress", upsert_batch
    )
    return StreamingJob(spark, inbox, [VISITS], [writer], daily_counts_table.read)


def emergency_load(
    spark: SparkSession, inbox: str, target: str, departments: DataFrame
) -> StreamingJob:
    """Build a job that tracks weekly treatments per bed for departments with emergency support.

    Weekly counts are stored for every department, so history is available for any that later
    gains emergency support.
    """
    weekly_counts_table = MergeTable(
        spark,
        f"{target}/weeks",
        "department_id bigint, week_start date, records bigint, critical_records bigint",
        keys=["department_id", "week_start"],
        combine={
            "records": F.sum("records"),
            "critical_records": F.sum("critical_records"),
        },
    )
    capacity_df = HospitalViews(spark, {"departments": departments}).departments(
        "emergency_support", "max_capacity"
    )

    def read_result() -> DataFrame:
        capacity = col("max_capacity")
        return (
            weekly_counts_table.read()
            .join(capacity_df.filter(col("emergency_support")), "department_id")
            .withColumn(
                "records_per_bed", when(capacity > 0, col("records") / capacity)
            )
            .drop("emergency_support", "max_capacity")
        )

    valid_df = filter_valid_events(
        read_inbox_stream(spark, inbox, MEDICAL_RECORDS),
        MEDICAL_RECORDS,
        "severity_level",
    )
    treatments_df = valid_df.select(
        ROW_SEQ,
        "record_id",
        "department_id",
        trunc("record_date", "week").alias("week_start"),
        col("severity_level")
        .eqNullSafe("critical")
        .cast("int")
        .alias("critical_records"),
    )
    updates_df = deduplicate_stream(treatments_df, MEDICAL_RECORDS.key).select(
        "department_id", "week_start", lit(1).alias("records"), "critical_records"
    )
    writer = foreach_micro_batch(
        updates_df, f"{target}/progress", weekly_counts_table.merge
    )
    return StreamingJob(spark, inbox, [MEDICAL_RECORDS], [writer], read_result)


def stream_daily_visits(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay the source's visits and return visit and distinct patient counts per day."""
    target_dir = target or new_scratch_path(spark, "attendance")
    job = daily_visits(spark, f"{target_dir}/inbox", target_dir)
    return job.replay(open_source(spark, source), increments)


def stream_emergency_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay the source's treatment records and return the weekly emergency department load."""
    tables = open_source(spark, source)
    target_dir = target or new_scratch_path(spark, "emergency")
    job = emergency_load(
        spark, f"{target_dir}/inbox", target_dir, tables["departments"]
    )
    return job.replay(tables, increments)
