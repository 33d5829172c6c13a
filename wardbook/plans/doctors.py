"""Doctor reports: activity, ratings, salary and workload."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, desc, greatest, lit

from wardbook.model import DOCTOR_DEPARTMENTS, MONEY_TOTAL_TYPE
from wardbook.operators import statistics
from wardbook.operators.clean import drop_missing
from wardbook.operators.joins import count_children
from wardbook.operators.sampling import top_n_rows
from wardbook.plans.hospital import HospitalViews
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import Source


def _get_rated_doctors(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    doctors = HospitalViews(spark, source).doctors("rating_avg", *columns)
    return doctors.filter(col("rating_avg").between(1, 5))


def top_doctors_by_visits(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top `k` doctors by appointment count, since visits have no doctor ID."""
    hospital = HospitalViews(spark, source)
    doctors = hospital.doctors(
        "first_name", "last_name", "specialization", "rating_avg", "salary"
    )
    return (
        count_children(doctors, hospital.appointments(), "doctor_id", "total_visits")
        .select(
            "doctor_id",
            concat("first_name", lit(" "), "last_name").alias("doctor_name"),
            "specialization",
            "total_visits",
            "rating_avg",
            "salary",
        )
        .orderBy(desc("total_visits"), "doctor_id")
        .limit(k)
    )


def top_rated_doctors(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top `k` doctors by rating with their rank, breaking ties by lowest ID."""
    doctors = _get_rated_doctors(
        spark, source, "first_name", "last_name", "specialization"
    ).select(
        "doctor_id",
        concat("first_name", lit(" "), "last_name").alias("doctor_name"),
        "specialization",
        "rating_avg",
    )
    return top_n_rows(doctors, k, [-col("rating_avg"), col("doctor_id")])


def rating_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return a histogram of doctor ratings with a bin width of 0.5."""
    doctors = _get_rated_doctors(spark, source)
    return statistics.grouped_histogram(
        doctors, "rating_avg", width=Decimal("0.5")
    ).select(
        col("bin_start").cast("decimal(2,1)").alias("band_start"),
        col("bin_end").cast("decimal(2,1)").alias("band_end"),
        col("count").alias("doctors"),
    )


def rating_salary_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between rating and salary for doctors with both values."""
    doctors = _get_rated_doctors(spark, source, "salary")
    return statistics.correlation(doctors, "rating_avg", "salary").toDF(
        "doctors", "correlation"
    )


def salary_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact box plot statistics for salary per specialization."""
    doctors = HospitalViews(spark, source).doctors("specialization", "salary")
    salary_stats = statistics.box_stats(doctors, "specialization", "salary")
    return salary_stats.withColumnRenamed("count", "doctors")


def salary_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear regression of salary on rating and years of experience per specialization."""
    doctors = _get_rated_doctors(
        spark, source, "specialization", "salary", "years_of_experience"
    )
    doctors = drop_missing(doctors, ["specialization"])
    fits = statistics.fit_linear_regression(
        doctors, "specialization", "salary", "rating_avg", "years_of_experience"
    )
    return fits.toDF(
        "specialization", "doctors", "intercept", "per_rating_point", "per_year", "r2"
    )


def workload_by_specialization(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate assignments and weekly hours by specialization, excluding null or negative hours."""
    hospital = HospitalViews(spark, source)
    return (
        hospital.entities(DOCTOR_DEPARTMENTS, "workload_hours_week")
        .filter(col("workload_hours_week") >= 0)
        .groupBy("doctor_id")
        .agg(
            count("*").alias("assignments"), F.sum("workload_hours_week").alias("hours")
        )
        .join(hospital.doctors("specialization"), "doctor_id")
        .groupBy("specialization")
        .agg(
            count("*").alias("doctors"),
            F.sum("assignments").alias("assignments"),
            F.sum("hours").alias("total_hours"),
            (F.sum("hours") / count("*")).alias("avg_hours_per_doctor"),
        )
    )


def doctor_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointment, treatment and patient metrics for every doctor.

    Doctors are ranked by appointment count within their specialization.
    """
    hospital = HospitalViews(spark, source)
    appointments = hospital.appointments().select(
        "doctor_id", "patient_id", lit(1).alias("appointments")
    )
    records = hospital.records("severity_level", "prescription_cost").select(
        "doctor_id",
        "patient_id",
        lit(1).alias("records"),
        (col("severity_level") == "critical").cast("int").alias("critical_records"),
        greatest("prescription_cost", lit(0)).alias("cost"),
    )
    sum_exprs = [
        F.sum(c).alias(c)
        for c in ("appointments", "records", "critical_records", "cost")
    ]
    activity = (
        appointments.unionByName(records, allowMissingColumns=True)
        .groupBy("doctor_id", "patient_id")
        .agg(*sum_exprs)
        .groupBy("doctor_id")
        .agg(*sum_exprs, count("*").alias("patients"))
    )
    count_cols = ("appointments", "records", "patients", "critical_records")
    scorecards = (
        hospital.doctors("specialization", "rating_avg")
        .join(activity, "doctor_id", "left")
        .select(
            "doctor_id",
            "specialization",
            "rating_avg",
            *(coalesce(name, lit(0)).alias(name) for name in count_cols),
            coalesce("cost", lit(0)).cast(MONEY_TOTAL_TYPE).alias("prescription_cost"),
        )
    )
    scorecards = materialize(scorecards, "scorecards")
    return statistics.rank_by_count(
        scorecards, "specialization", "appointments", "specialty_rank"
    )
