"""Patient reports: demographics, chronic diseases and visit frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    month,
    try_divide,
    when,
    year,
)

from wardbook.model import GENDERS, MONEY_TOTAL_TYPE, PATIENT_PHONES, PATIENTS
from wardbook.operators.clean import drop_missing, filter_valid, filter_valid_phones
from wardbook.operators.components import connected_components
from wardbook.operators.constraints import in_range
from wardbook.operators.joins import count_children, find_hot_keys, spread_join
from wardbook.operators.statistics import grouped_histogram
from wardbook.plans.hospital import HospitalViews
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import Source, get_feed_rows


def disease_patient_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count patient-disease links per chronic disease, highest first."""
    links = HospitalViews(spark, source).disease_links()
    counts = links.groupBy("disease_name").agg(count("*").alias("patient_count"))
    return counts.orderBy(desc("patient_count"), "disease_name")


def multi_disease_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return patients with more than one chronic disease record, highest count first."""
    links = HospitalViews(spark, source).disease_links()
    return (
        links.groupBy("patient_id")
        .agg(count("*").alias("chronic_diseases_count"))
        .filter(col("chronic_diseases_count") > 1)
        .orderBy(desc("chronic_diseases_count"), "patient_id")
    )


def top_repeat_patients(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top `k` repeat patients by recorded visit count."""
    hospital = HospitalViews(spark, source)
    patients = hospital.patients("first_name", "last_name", "age", "gender")
    return (
        count_children(patients, hospital.visits(), "patient_id", "total_visits")
        .filter(col("total_visits") > 1)
        .withColumn("patient_name", concat("first_name", lit(" "), "last_name"))
        .select("patient_id", "patient_name", "age", "gender", "total_visits")
        .orderBy(desc("total_visits"), "patient_id")
        .limit(k)
    )


def new_patients_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count patients by month of first visit. Patients with no visits have a null month."""
    hospital = HospitalViews(spark, source)
    first_visits = (
        hospital.visits()
        .groupBy("patient_id")
        .agg(F.min("visit_date").alias("admitted"))
    )
    return (
        hospital.patients()
        .join(first_visits, "patient_id", "left")
        .groupBy(year("admitted").alias("year"), month("admitted").alias("month"))
        .agg(count("*").alias("new_patients"))
        .orderBy("year", "month")
    )


def age_histogram_by_gender(
    spark: SparkSession, source: Source, max_bins: int = 30
) -> DataFrame:
    """Count patients by gender and age bin, using the same bin edges for both genders."""
    patients = HospitalViews(spark, source).patients("gender", "age")
    patients = filter_valid(patients, {"gender": GENDERS}).filter(
        in_range(PATIENTS["age"])
    )
    return grouped_histogram(patients, "age", ["gender"], max_bins).select(
        "gender", col("bin_start").cast("int"), col("bin_end").cast("int"), "count"
    )


def patient_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize patients by gender and by city. Each mean excludes only its out-of-range values."""
    avg_aliases = {
        "age": "avg_age",
        "height_cm": "avg_height_cm",
        "weight_kg": "avg_weight_kg",
        "visits_count": "avg_visits",
    }
    patients = HospitalViews(spark, source).patients("gender", "city", *avg_aliases)
    in_range_values = {
        name: when(in_range(PATIENTS[name]), col(name)) for name in avg_aliases
    }
    return (
        patients.withColumns(in_range_values)
        .unpivot(list(avg_aliases), ["gender", "city"], "dimension", "group_value")
        .groupBy("dimension", "group_value")
        .agg(
            count("*").alias("patients"),
            *(
                try_divide(F.sum(name).cast("double"), count(name)).alias(alias)
                for name, alias in avg_aliases.items()
            ),
        )
    )


def patient_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per patient with visit and disease counts and paid and pending totals.

    Each source is pre-aggregated to one row per patient to avoid join fan-out.
    """
    hospital = HospitalViews(spark, source)
    status = col("payment_status")
    visits = (
        hospital.visits()
        .groupBy("patient_id")
        .agg(count("*").alias("visits"), F.max("visit_date").alias("last_visit"))
    )
    diseases = hospital.disease_links().distinct().groupBy("patient_id").count()
    payments = (
        hospital.payments()
        .groupBy("patient_id")
        .agg(
            F.sum(when(status == "completed", col("amount"))).alias("paid"),
            F.sum(when(status == "pending", col("amount"))).alias("pending"),
        )
    )
    return (
        hospital.patients("visits_count")
        .join(visits, "patient_id", "left")
        .join(diseases, "patient_id", "left")
        .join(payments, "patient_id", "left")
        .select(
            "patient_id",
            col("visits_count").alias("declared_visits"),
            coalesce("visits", lit(0)).alias("visits"),
            "last_visit",
            coalesce("count", lit(0)).alias("diseases"),
            coalesce("paid", lit(0)).cast(MONEY_TOTAL_TYPE).alias("paid"),
            coalesce("pending", lit(0)).cast(MONEY_TOTAL_TYPE).alias("pending"),
        )
    )


def visit_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each patient's visit count and the gaps in days between distinct visit dates.

    Visits are pre-aggregated by day, so even a hot key such as a shared walk-in account has only
    one row per day.
    """
    daily_visits = (
        HospitalViews(spark, source)
        .visits()
        .groupBy("patient_id", "visit_date")
        .count()
    )
    previous_date = lag("visit_date").over(
        Window.partitionBy("patient_id").orderBy("visit_date")
    )
    return (
        daily_visits.withColumn("gap", datediff("visit_date", previous_date))
        .groupBy("patient_id")
        .agg(
            F.sum("count").alias("visits"),
            count("*").alias("visit_days"),
            avg("gap").alias("avg_gap_days"),
            F.max("gap").alias("max_gap_days"),
            count_if(col("gap") <= 30).alias("returns_within_30_days"),
        )
    )


def shared_phone_groups(
    spark: SparkSession, source: Source, max_sharers: int = 20
) -> DataFrame:
    """Group patients into connected components linked by shared phone numbers.

    A number shared by more than `max_sharers` patients is treated as a placeholder and adds no
    edges. The group ID is the smallest patient ID in the group. Unlinked patients are singletons.
    """
    phones = get_feed_rows(HospitalViews(spark, source).tables, PATIENT_PHONES).select(
        "patient_id", "phone"
    )
    phones = filter_valid_phones(drop_missing(phones, ["patient_id"]), "phone")
    pairs = phones.withColumn("phone", col("phone").cast("bigint")).distinct()
    pairs = materialize(pairs, "phones")
    shared_phones = (
        pairs.groupBy("phone")
        .agg(F.min("patient_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_sharers))
    )
    edges = spread_join(
        pairs,
        shared_phones,
        ["phone"],
        "inner",
        find_hot_keys(pairs, ["phone"])["phone"],
    )
    components = connected_components(edges, "first_holder", "patient_id")
    return (
        pairs.select("patient_id")
        .distinct()
        .join(components.withColumnRenamed("node", "patient_id"), "patient_id", "left")
        .select(
            "patient_id",
            coalesce("component", "patient_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
