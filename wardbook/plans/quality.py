"""Data quality checks on the raw source tables, before loading."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    nullif,
    stack,
    struct,
    when,
)

from wardbook import model
from wardbook.functions.values import is_phone, normalized, trim_whitespace
from wardbook.model import BATCH_NO, FEEDS, ID_TYPE, ROW_SEQ, TABLES, Table
from wardbook.operators import clean, constraints, profile
from wardbook.operators.keys import distinct_keys
from wardbook.operators.profile import union_with_label
from wardbook.plans.hospital import HospitalViews
from wardbook.session import run_concurrently
from wardbook.sources.scratch import new_scratch_path
from wardbook.sources.tables import Source, open_source, read_feed, list_table_names

MAIN_TABLES = (
    model.DOCTORS,
    model.PATIENTS,
    model.DEPARTMENTS,
    model.APPOINTMENTS,
    model.VISITS,
    model.MEDICAL_RECORDS,
    model.PAYMENTS,
)
CONTACT_TABLES = tuple(table for table in TABLES.values() if table.kind)

_CHILD_FEEDS = {
    feed.kind or feed.name: feed for feed in FEEDS.values() if feed.foreign_keys
}


def _read_tables_without_metadata(
    spark: SparkSession, source: Source
) -> dict[str, DataFrame]:
    """Read the source tables and drop their metadata columns."""
    tables = open_source(spark, source)
    return {
        name: tables[name].drop(ROW_SEQ, BATCH_NO) for name in list_table_names(tables)
    }


def table_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and data column count of each source table."""
    return profile.table_shapes(_read_tables_without_metadata(spark, source))


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count and percentage for each source table."""
    return profile.null_profile(_read_tables_without_metadata(spark, source))


def column_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count and percentage for each column of each source table."""
    return profile.column_null_profile(_read_tables_without_metadata(spark, source))


def duplicate_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of exact duplicate rows in each source table."""
    return profile.duplicate_profile(_read_tables_without_metadata(spark, source))


def coercion_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values that type coercion would lose in each numeric, date or boolean column."""
    tables = open_source(spark, source)

    def profile_table(table: Table) -> DataFrame:
        typed_fields = [
            field for field in table.fields if field.type not in (ID_TYPE, "string")
        ]
        return profile.coercion_profile(read_feed(tables, table), typed_fields)

    return union_with_label({table.name: profile_table(table) for table in MAIN_TABLES})


def domain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the categorical values in each batch that are still invalid after normalization."""
    tables = open_source(spark, source)

    def find_violations(table: Table, field: model.Field) -> DataFrame:
        df = read_feed(tables, table).select(ROW_SEQ, BATCH_NO, field.name)
        df = clean.normalize_text(
            df, [field.name], field.trim, synonyms=dict(field.synonyms)
        )
        return clean.find_domain_violations(
            df, field.name, field.listed, by=[BATCH_NO]
        ).select(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            "*",
        )

    violations = (
        find_violations(t, field)
        for t in MAIN_TABLES
        for field in t.fields
        if field.listed
    )
    return reduce(DataFrame.unionByName, violations)


def phone_policy_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Count the numbers in each phone table that are valid, recoverable by cleaning, or unusable.

    Doctor phones use a lenient load policy and patient phones a strict one. This report shows how
    many numbers each policy drops.
    """
    tables = open_source(spark, source)

    def count_by_validity(table: Table) -> DataFrame:
        phones = read_feed(tables, table).withColumn(
            "is_valid", is_phone(trim_whitespace("phone"))
        )
        return clean.clean_phones(phones, "phone").agg(
            count("*").alias("row_count"),
            count_if("is_valid").alias("valid"),
            (count("phone") - count_if("is_valid")).alias("recoverable"),
            (count("*") - count("phone")).alias("unusable"),
        )

    return union_with_label(
        {
            table.name: count_by_validity(table)
            for table in (model.DOCTOR_PHONES, model.PATIENT_PHONES)
        }
    )


def check_column_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cell that violates a database column constraint, with the first rule it fails."""
    tables = open_source(spark, source)
    violations = (
        union_with_label(
            {table.source: constraints.check_cells(read_feed(tables, table), table)}
        )
        for table in (*MAIN_TABLES, *CONTACT_TABLES)
    )
    return reduce(DataFrame.unionByName, violations)


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each row with a duplicate primary or unique key, and that key's first occurrence.

    String keys are trimmed and lowercased before comparison. Blank keys are never duplicates.
    """
    tables = open_source(spark, source)
    checked_tables = (*MAIN_TABLES, model.DOCTOR_DEPARTMENTS)
    labels = [
        (table.name, key)
        for table in checked_tables
        for key in ("primary", *table.unique)
    ]
    id_padding = lit(0).cast(ID_TYPE)
    text_padding = lit("")

    # Pad all keys to a common schema (label index, two IDs, one string) to share a single shuffle.
    def stack_keys(table: Table) -> DataFrame:
        first_id, second_id, *_ = *table.key, id_padding
        key_parts = {"primary": (first_id, second_id, text_padding)}
        for name in table.unique:
            key_parts[name] = (
                id_padding,
                id_padding,
                nullif(normalized(col(name)), text_padding),
            )
        entries = [
            (lit(labels.index((table.name, key))), *key_parts[key]) for key in key_parts
        ]
        stacked = stack(lit(len(entries)), *chain.from_iterable(entries))
        return read_feed(tables, table).select(
            ROW_SEQ, BATCH_NO, stacked.alias("n", "a", "b", "text")
        )

    all_keys = reduce(DataFrame.unionByName, map(stack_keys, checked_tables))
    duplicates = constraints.check_unique(
        all_keys, ["n", "a", "b", "text"], carry=[BATCH_NO, "n"]
    )
    return duplicates.select(
        lit([table for table, _ in labels])[col("n")].alias("table_name"),
        lit([key for _, key in labels])[col("n")].alias("key_name"),
        ROW_SEQ,
        f"first_{ROW_SEQ}",
        (col(f"first_{BATCH_NO}") < col(BATCH_NO)).alias("earlier_batch"),
    )


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the table, row, column and value of each foreign key with no matching parent row."""
    tables = open_source(spark, source)
    parent_names = {name for table in FEEDS.values() for name in table.parents}
    parent_keys = {
        name: distinct_keys(tables[name], *TABLES[name].key) for name in parent_names
    }

    def find_orphans(table: Table) -> DataFrame:
        return constraints.check_foreign_keys(
            read_feed(tables, table), table, parent_keys
        )

    orphans = run_concurrently(spark, find_orphans, _CHILD_FEEDS.values())
    return union_with_label(dict(zip(_CHILD_FEEDS, orphans)), "child")


def check_foreign_keys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count nulls and orphans for each foreign key, and write `orphan_rows` to `output`."""
    tables = open_source(spark, source)

    def count_rows_and_nulls(table: Table) -> DataFrame:
        fk_stats = (
            struct(
                lit(field.given_name).alias("column_name"),
                lit(field.parent).alias("parent"),
                count("*").alias("row_count"),
                (count("*") - count(field.name)).alias("null_count"),
            )
            for field in table.foreign_keys
        )
        aggregated = read_feed(tables, table).agg(array(*fk_stats).alias("lines"))
        return aggregated.select(inline("lines"))

    orphans = orphan_rows(spark, tables)
    output = output or new_scratch_path(spark, "orphans")
    orphans.hint("rebalance").write.parquet(output)
    orphans = spark.read.schema(orphans.schema).parquet(output)
    orphan_counts = orphans.groupBy("child", "column_name").agg(
        count("*").alias("orphan_rows"), count_distinct("value").alias("orphan_keys")
    )
    totals = {name: count_rows_and_nulls(table) for name, table in _CHILD_FEEDS.items()}
    return (
        union_with_label(totals, "child")
        .join(orphan_counts, ["child", "column_name"], "left")
        .fillna(0)
    )


def payment_link_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find payments whose appointment or record belongs to a different patient or department.

    The referenced rows exist, so foreign key checks do not catch these mismatches.
    """
    hospital = HospitalViews(spark, source)
    appointments = hospital.entities(model.APPOINTMENTS, "patient_id")
    records = hospital.entities(model.MEDICAL_RECORDS, "patient_id", "department_id")
    lookups = {
        "appointment_id": appointments.toDF("appointment_id", "appointment_patient"),
        "record_id": records.toDF("record_id", "record_patient", "record_department"),
    }
    linked_cols = ["appointment_patient", "record_patient", "record_department"]
    payment_cols = ["payment_id", "patient_id", "department_id", "amount"]
    is_department = col("mismatch") == "record_department"
    payment_value = when(is_department, col("department_id")).otherwise(
        col("patient_id")
    )
    return (
        hospital.payments_with(lookups, "department_id")
        .unpivot(payment_cols, linked_cols, "mismatch", "linked_value")
        .withColumn("payment_value", payment_value)
        .filter(col("payment_value") != col("linked_value"))
        .select("payment_id", "mismatch", "payment_value", "linked_value", "amount")
    )
