"""Approximate aggregates from fixed-size sketches, for tables too large to count or sort exactly."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    trunc,
)

from wardbook.functions.values import month_key
from wardbook.model import PAYMENTS, VISITS
from wardbook.operators.clean import drop_missing, coerce_table_columns
from wardbook.plans.hospital import HospitalViews
from wardbook.sources.scratch import new_scratch_path
from wardbook.sources.tables import Source

# 2^15 registers give a standard error of about 0.6%, so a 5% error exceeds eight standard errors.
HLL_LG_CONFIG_K = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

# Each scan task builds a sketch. Merge them in groups first so that no task receives them all.
_MERGE_GROUPS = 256

_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}


def build_monthly_patient_sketches(visits: DataFrame) -> DataFrame:
    """Aggregate dated visits into a row count and a HyperLogLog `sketch` of patients per month."""
    columns = ["patient_id", "visit_date"]
    valid_visits = drop_missing(
        coerce_table_columns(visits.select(*columns), VISITS, tested=columns), columns
    )
    return (
        valid_visits.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(trunc("visit_date", "month").alias("month"), "merge_group")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("patient_id", HLL_LG_CONFIG_K).alias("part"),
        )
        .groupBy("month")
        .agg(F.sum("n").alias("row_count"), hll_union_agg("part").alias("sketch"))
    )


def estimate_patients_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct patient estimates per month, per year and for `all`."""
    month = month_key(col("month"))
    periods = array(month, substring(month, 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
    )


def approx_distinct_patients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write monthly sketches to `output` and estimate distinct visiting patients per period."""
    sketches = build_monthly_patient_sketches(
        HospitalViews(spark, source).tables[VISITS.name]
    )
    output = output or new_scratch_path(spark, "sketches")
    sketches.write.parquet(output)
    return estimate_patients_per_period(
        spark.read.schema(sketches.schema).parquet(output)
    )


def approx_payment_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact min and max and the approximate quartiles and p99 of amounts per method."""
    probabilities = list(_QUANTILES.values())
    return (
        HospitalViews(spark, source)
        .payments()
        .groupBy("method")
        .agg(
            count("*").alias("payments"),
            F.min("amount").alias("min_amount"),
            percentile_approx("amount", probabilities, QUANTILE_ACCURACY).alias("cuts"),
            F.max("amount").alias("max_amount"),
        )
        .select(
            "method",
            "payments",
            "min_amount",
            *(col("cuts")[i].alias(name) for i, name in enumerate(_QUANTILES)),
            "max_amount",
        )
    )


def approx_frequent_patients(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Return all patients with at least `share` of the payment rows, and none below `share / 2`.

    Each group of scan tasks builds one frequent-items sketch and emits its top-k counts, which are
    then summed. A sketch with m counters has an error of at most 3.5 / m of its rows, and an id
    outside the top k accounts for at most 1 / k of them. The combined error is below `share / 4`,
    so a threshold of `0.75 * share` meets both guarantees without shuffling the ids.
    """
    payments = drop_missing(
        HospitalViews(spark, source).rows(PAYMENTS, "patient_id"), ["patient_id"]
    )
    k = ceil(10 / share)
    num_counters = ceil(40 / share)
    top_k = call_function("approx_top_k", col("patient_id"), lit(k), lit(num_counters))
    return (
        payments.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(top_k.alias("entries"))
        .select(inline("entries").alias("patient_id", "n"))
        .groupBy("patient_id")
        .agg(F.sum("n").alias("row_count"))
        .filter(col("row_count") >= 0.75 * share * payments.count())
    )
