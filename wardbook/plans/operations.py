"""Hospital operations reports: departments, visits and appointments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    inline,
    lit,
    struct,
)

from wardbook.functions.values import period_start
from wardbook.model import DOCTOR_DEPARTMENTS, MEDICAL_RECORDS
from wardbook.operators.clean import drop_missing, filter_valid
from wardbook.operators.joins import count_children, find_hot_keys, spread_join
from wardbook.operators.ordering import range_partition_id, with_previous_row
from wardbook.operators.statistics import resample_daily_count
from wardbook.plans.hospital import HospitalViews
from wardbook.sources.tables import Source


def department_doctor_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count doctor assignments per department, highest first, combining same-name departments."""
    hospital = HospitalViews(spark, source)
    departments = hospital.departments("department_name")
    assignments = hospital.entities(DOCTOR_DEPARTMENTS)
    counts = count_children(
        departments,
        assignments,
        "department_id",
        "doctor_count",
        group=["department_name"],
    )
    return counts.orderBy(desc("doctor_count"), "department_name")


def department_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute bed utilization (occupancy / capacity) by department name and emergency support."""
    departments = HospitalViews(spark, source).departments(
        "department_name", "emergency_support", "current_occupancy", "max_capacity"
    )
    return (
        filter_valid(departments, minimums={"current_occupancy": 0, "max_capacity": 1})
        .groupBy("department_name", "emergency_support")
        .agg(
            count("*").alias("departments"),
            F.sum("current_occupancy").alias("occupancy"),
            F.sum("max_capacity").alias("capacity"),
        )
        .withColumn("utilization", col("occupancy") / col("capacity"))
    )


def department_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count medical records and distinct patients per department, highest record count first."""
    hospital = HospitalViews(spark, source)
    return (
        hospital.records()
        .groupBy("department_id")
        .agg(
            count("*").alias("records"), count_distinct("patient_id").alias("patients")
        )
        .join(hospital.departments("department_name"), "department_id")
        .select("department_id", "department_name", "records", "patients")
        .orderBy(desc("records"), "department_id")
    )


def patient_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the transition count and average gap in days for each pair of departments.

    A transition is two consecutive medical records for the same patient. `pct` is the pair's
    percentage of all transitions from `from_department`.
    """
    hospital = HospitalViews(spark, source)
    departments = drop_missing(
        hospital.departments("department_name"), ["department_name"]
    )
    raw_records = hospital.rows(MEDICAL_RECORDS, "record_id", "department_id")
    hot_keys = find_hot_keys(raw_records, ["department_id"])["department_id"]
    transitions = with_previous_row(
        spread_join(
            hospital.records(), departments, ["department_id"], "inner", hot_keys
        ),
        by=["patient_id"],
        day="record_date",
        order="record_id",
        columns=["department_name", "record_date"],
        ranges=range_partition_id(raw_records, "record_id"),
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_department"))
    return (
        transitions.filter(col("previous").isNotNull())
        .select(
            col("previous.department_name").alias("from_department"),
            col("department_name").alias("to_department"),
            datediff("record_date", "previous.record_date").alias("days"),
        )
        .groupBy("from_department", "to_department")
        .agg(count("*").alias("moves"), avg("days").alias("avg_days"))
        .withColumn("pct", 100 * col("moves") / total_outgoing)
    )


def daily_visits_filled(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits per day from the first to the last visit date, filling missing days with 0."""
    visits = HospitalViews(spark, source).visits()
    return resample_daily_count(visits, "visit_date").orderBy("visit_date")


def appointment_trends(
    spark: SparkSession, source: Source, grains: Sequence[str] = ("day", "quarter")
) -> DataFrame:
    """Return the appointment count and earliest appointment time per grain and period."""
    appointment_date = col("appointment_date")
    periods = (
        struct(
            lit(grain).alias("grain"),
            period_start(appointment_date, grain).alias("period_start"),
        )
        for grain in grains
    )
    return (
        HospitalViews(spark, source)
        .appointments()
        .select(appointment_date, inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            count("*").alias("appointments"), F.min(appointment_date).alias("earliest")
        )
    )
