"""Build the dashboard's wide table from the hospital tables, and read its CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from wardbook import model
from wardbook.model import ID_TYPE, MONEY_TYPE, TIMESTAMP_TYPE, Field, Table
from wardbook.operators.clean import (
    conform_columns,
    coerce_table_columns,
    with_month_key,
)
from wardbook.operators.joins import find_hot_keys, lookup_join
from wardbook.plans.hospital import HospitalViews
from wardbook.sources.csv import (
    SURPLUS_FIELDS,
    read_csv_lenient,
    split_lines,
    write_csv,
)
from wardbook.sources.lines import CsvLines
from wardbook.sources.scratch import materialize, new_scratch_path
from wardbook.sources.tables import Source, open_source

# The wide table's columns in file order. Gender and age are the doctor's; country is the patient's.
WIDE_TABLE_SCHEMA = Table(
    "dashboard",
    (
        Field("doctor_id", ID_TYPE),
        Field("gender"),
        Field("age", "int"),
        Field("years_of_experience", "int"),
        Field("salary", MONEY_TYPE),
        Field("department_name"),
        Field("num_staff", "int"),
        Field("equipment_name"),
        Field("patient_id", ID_TYPE),
        Field("age_patient", "int"),
        Field("country"),
        Field("visits_count", "int"),
        Field("disease_name"),
        Field("severity_level"),
        Field("prescription_cost", MONEY_TYPE),
        Field("record_date", "date"),
        Field("appointment_date", TIMESTAMP_TYPE),
        Field("notes"),
        Field("visit_date", "date"),
        Field("amount", MONEY_TYPE),
        Field("method"),
        Field("payment_status"),
        Field("payment_date", TIMESTAMP_TYPE),
    ),
    key=(),
)

LINES_TABLE = "dashboard_lines"


def build_wide_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Denormalize the hospital tables to one row per clean payment and write CSV to `output`.

    One-to-many relations are first aggregated to one value per patient or department (the latest
    visit, the first disease and equipment by name), so join fan-out cannot double-count revenue.
    """
    hospital = HospitalViews(spark, source)
    visits = (
        hospital.rows(model.VISITS, "patient_id", "visit_date")
        .groupBy("patient_id")
        .agg(F.max("visit_date").alias("visit_date"))
    )
    diseases = (
        hospital.disease_links()
        .groupBy("patient_id")
        .agg(F.min("disease_name").alias("disease_name"))
    )
    equipment = (
        hospital.tables[model.DEPARTMENT_EQUIPMENT.name]
        .groupBy("department_id")
        .agg(F.min("equipment_name").alias("equipment_name"))
    )
    records = hospital.entities(
        model.MEDICAL_RECORDS,
        *(
            "doctor_id",
            "department_id",
            "severity_level",
            "prescription_cost",
            "record_date",
        ),
    ).withColumnsRenamed({"doctor_id": "treated_by", "department_id": "treated_in"})
    appointments = hospital.entities(
        model.APPOINTMENTS, "doctor_id", "appointment_date"
    )
    patients = (
        hospital.patients("age", "country", "visits_count")
        .withColumnRenamed("age", "age_patient")
        .join(visits, "patient_id", "full")
        .join(diseases, "patient_id", "full")
    )
    departments = hospital.departments("department_name", "num_staff").join(
        equipment, "department_id", "full"
    )
    doctors = hospital.as_given(
        model.DOCTORS, "gender", "age", "years_of_experience", "salary"
    )

    lookups = {
        "record_id": records,
        "appointment_id": appointments,
        "patient_id": patients,
    }
    wide_df = (
        hospital.payments_with(lookups, "department_id")
        .withColumn("doctor_id", coalesce("treated_by", "doctor_id"))
        .withColumn("department_id", coalesce("department_id", "treated_in"))
    )
    # Find hot keys after joining, as skew can come from payments, records or appointments.
    wide_df = materialize(wide_df, "linked")
    hot_keys = find_hot_keys(wide_df, ["doctor_id", "department_id"])
    for key, lookup_df in {
        "doctor_id": coerce_table_columns(doctors, WIDE_TABLE_SCHEMA),
        "department_id": departments,
    }.items():
        wide_df = lookup_join(wide_df, lookup_df, key, hot=hot_keys[key])
    wide_df = wide_df.select(
        "payment_id", *(name for name in WIDE_TABLE_SCHEMA.columns if name != "notes")
    )
    wide_df = materialize(with_month_key(wide_df, "payment_date"), "wide")
    write_csv(wide_df, output or new_scratch_path(spark, "wide-csv"))
    return wide_df


def read_wide_table(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read the wide table and cast it to its schema, selecting only `columns` if any are given.

    The source is either a path ending in `.csv`, or contains the `dashboard` table written by
    `dashboard_typed_table` or the export's raw lines as `dashboard_lines`. Ragged lines are parsed
    leniently, and an invalid value becomes null without dropping its row.
    """
    if isinstance(source, str) and source.endswith(".csv"):
        raw_df = read_csv_lenient(spark, source)
    elif WIDE_TABLE_SCHEMA.name in (tables := open_source(spark, source)):
        raw_df = tables[WIDE_TABLE_SCHEMA.name]
    else:
        raw_df = split_lines(
            tables[LINES_TABLE], "csv_line", WIDE_TABLE_SCHEMA.columns, columns
        )
    return coerce_table_columns(
        raw_df.select(*columns) if columns else raw_df,
        WIDE_TABLE_SCHEMA,
        tested=WIDE_TABLE_SCHEMA.columns,
    )


def dashboard_typed_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Cast the dashboard export to its schema, add `month_year`, and write Parquet under `target`.

    All three dashboard tabs can then use that directory as their source to avoid reparsing the CSV.
    """
    return _persist_typed_table(
        read_wide_table(spark, source),
        target or new_scratch_path(spark, WIDE_TABLE_SCHEMA.name),
    )


def convert_csv_export(
    export: CsvLines, target: str
) -> tuple[DataFrame, dict[str, int]]:
    """Convert a CSV file like `dashboard_typed_table`, and also count records by parse outcome."""
    required_columns = [name for name in WIDE_TABLE_SCHEMA.columns if name != "notes"]
    observation = Observation()
    surplus = col(SURPLUS_FIELDS)
    metric_conditions = {
        "kept": surplus <= 0,
        "over_long": surplus > 0,
        "short": surplus < 0,
        "multiline_notes": (surplus <= 0) & col("notes").contains("\n"),
    }
    records = read_csv_lenient(export.spark, export, with_surplus=True)
    records = conform_columns(
        records, [*required_columns, SURPLUS_FIELDS], ["notes"]
    ).observe(
        observation,
        *(
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        ),
    )
    typed_df = _persist_typed_table(
        coerce_table_columns(
            records.filter(surplus <= 0).select(WIDE_TABLE_SCHEMA.columns),
            WIDE_TABLE_SCHEMA,
        ),
        target,
    )
    export.require_unchanged()
    return typed_df, {name: observation.get.get(name, 0) for name in metric_conditions}


def _persist_typed_table(typed_df: DataFrame, target: str) -> DataFrame:
    output_df = with_month_key(typed_df, "payment_date")
    path = f"{target}/{WIDE_TABLE_SCHEMA.name}.parquet"
    output_df.write.parquet(path)
    return typed_df.sparkSession.read.schema(output_df.schema).parquet(path)
