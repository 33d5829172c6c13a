"""Row previews, sampled link tables, and synthetic payments for testing jobs at full scale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from wardbook.functions.draws import DEFAULT_SEED
from wardbook.model import BATCH_NO, PAYMENT_METHODS, PAYMENT_STATUSES
from wardbook.operators import generate, sampling
from wardbook.operators.keys import KeyPool
from wardbook.sources.csv import write_csv
from wardbook.sources.scratch import new_scratch_path
from wardbook.sources.tables import Source, open_source


def preview_rows(
    spark: SparkSession, source: Source, table: str = "patients", n: int = 5
) -> DataFrame:
    """Return the first `n` raw rows of each of a table's input files."""
    return sampling.preview_rows(open_source(spark, source)[table], n, by=[BATCH_NO])


def sample_rows(
    spark: SparkSession,
    source: Source,
    table: str = "chronic_diseases",
    n: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `n` rows of a table without replacement, for manual inspection."""
    df = open_source(spark, source)[table].drop(BATCH_NO)
    return sampling.preview_rows(df, n, seed=seed).withColumnRenamed(
        "position", "draw_no"
    )


def sample_patient_diseases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n: int = 10_000,
    labels: int = 15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `n` links between patients and the most common diseases, and write them as CSV."""
    tables = open_source(spark, source)
    diagnoses = tables["chronic_diseases"].filter(col("disease_name").isNotNull())
    counts = diagnoses.groupBy("disease_name").count()
    top_diseases = counts.orderBy(desc("count"), "disease_name").limit(labels).collect()
    patients = KeyPool.of(tables["patients"], "patient_id")
    names = [row.disease_name for row in top_diseases]
    links = sampling.sample_link_table(
        patients, "patient_id", names, "disease_name", n, seed
    )
    write_csv(links, output or new_scratch_path(spark, "links"))
    return links


def generate_test_payments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int = 2023,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic payments as CSV, using the source's patient ids and payment row count."""
    tables = open_source(spark, source)
    year_start = datetime(year, 1, 1)
    year_end = datetime(year, 12, 31, 23, 59, 59)
    columns = {
        "payment_id": generate.serial(),
        "patient_id": KeyPool.of(tables["patients"], "patient_id"),
        "method": generate.one_of(PAYMENT_METHODS),
        "amount": generate.decimal(10, 5000, precision=10),
        "payment_date": generate.timestamp_between(year_start, year_end),
        "payment_status": generate.one_of(PAYMENT_STATUSES),
        "transaction_id": generate.pattern("#" * 16, unique=True),
    }
    payments = generate.generate_table(spark, columns, tables["payments"].count(), seed)
    write_csv(payments, output or new_scratch_path(spark, "test-payments"))
    return payments
