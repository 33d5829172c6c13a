"""Revenue reports on cleaned payments. Revenue includes all statuses, even failed and refunded.

Averages cast the exact decimal sum to double before dividing, because `avg` rounds decimals to six
places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, month, try_divide, year

from wardbook.model import APPOINTMENTS, MEDICAL_RECORDS, MONEY_TOTAL_TYPE
from wardbook.operators.statistics import resample_monthly_sum, with_percent_of_total
from wardbook.plans.hospital import HospitalViews
from wardbook.sources.tables import Source


def payment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the count, total, average and date range of all payments."""
    payments = HospitalViews(spark, source).payments()
    return payments.agg(
        count("*").alias("total_payments"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
        try_divide(F.sum("amount").cast("double"), count("*")).alias("avg_payment"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and payment count for each month with payments, in chronological order."""
    return (
        HospitalViews(spark, source)
        .payments()
        .groupBy(
            year("payment_date").alias("year"), month("payment_date").alias("month")
        )
        .agg(
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("monthly_revenue"),
            count("*").alias("payment_count"),
        )
        .orderBy("year", "month")
    )


def _summarize_by(payments: DataFrame, group_col: str) -> DataFrame:
    return (
        payments.groupBy(group_col)
        .agg(
            count("*").alias("count"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            (F.sum("amount").cast("double") / count("*")).alias("avg_amount"),
        )
        .orderBy(desc("count"), group_col)
    )


def payment_method_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, total and average amount per payment method, by descending count."""
    return _summarize_by(HospitalViews(spark, source).payments(), "method")


def payment_status_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, total and average amount per payment status, by descending count."""
    return _summarize_by(HospitalViews(spark, source).payments(), "payment_status")


def build_revenue_series(hospital: HospitalViews) -> DataFrame:
    """Return `month_end` and `amount` for every month from the first payment to the last."""
    series = resample_monthly_sum(hospital.payments(), "payment_date", "amount")
    return series.withColumn("amount", col("amount").cast(MONEY_TOTAL_TYPE))


def monthly_revenue_filled(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue by month-end date, zero-filling months without payments."""
    return build_revenue_series(HospitalViews(spark, source)).orderBy("month_end")


def revenue_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Average each calendar month's revenue across years, counting months without payments as 0."""
    return (
        build_revenue_series(HospitalViews(spark, source))
        .groupBy(month("month_end").alias("month"))
        .agg(
            count("*").alias("years"),
            (F.sum("amount").cast("double") / count("*")).alias("avg_revenue"),
        )
    )


def _compute_revenue_shares(
    payments: DataFrame, labels: DataFrame, key: str, label: str
) -> DataFrame:
    """Compute revenue and share per label, pre-aggregating by join key to avoid a skewed join."""
    totals = (
        payments.groupBy(key)
        .agg(F.sum("amount").alias("amount"))
        .join(labels.filter(col(label).isNotNull()), key)
        .groupBy(label)
        .agg(F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"))
    )
    return with_percent_of_total(totals, "amount")


def revenue_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and share per department name, for payments that match a known department."""
    hospital = HospitalViews(spark, source)
    payments = hospital.payments("department_id")
    departments = hospital.departments("department_name")
    return _compute_revenue_shares(
        payments, departments, "department_id", "department_name"
    )


def revenue_by_specialization(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and share by the treating doctor's specialization.

    The doctor is taken from the payment's medical record, falling back to its appointment. Payments
    with no matching specialization are excluded from both the group sums and the overall total.
    """
    hospital = HospitalViews(spark, source)
    records = hospital.entities(MEDICAL_RECORDS, "doctor_id").toDF(
        "record_id", "treated_by"
    )
    appointments = hospital.entities(APPOINTMENTS, "doctor_id")
    payments = hospital.payments_with(
        {"record_id": records, "appointment_id": appointments}
    )
    payments = payments.select(
        coalesce("treated_by", "doctor_id").alias("doctor_id"), "amount"
    )
    doctors = hospital.doctors("specialization")
    return _compute_revenue_shares(payments, doctors, "doctor_id", "specialization")
