"""Generates a synthetic hospital dataset of any size as the thirteen CSV files the loaders expect.

Every table has ids 1 to n, so foreign keys are sampled from that range without a join or shuffle.
Values that must be unique are derived from the row number.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardbook.functions.draws import DEFAULT_SEED
from wardbook.model import TABLES, Field, Table
from wardbook.operators import generate
from wardbook.operators.generate import (
    ColumnGenerator,
    decimal,
    concat_parts,
    one_of,
    pattern,
    serial,
    whole,
)
from wardbook.operators.profile import union_with_label
from wardbook.session import run_concurrently
from wardbook.sources.csv import csv_line, write_csv
from wardbook.sources.scratch import new_scratch_path
from wardbook.sources.tables import Source, open_source

# The latest graduation or hire year, the year of all payments, and the year of all other events.
LAST_HIRING_YEAR = 2025
PAYMENT_YEAR = 2023
EVENT_YEAR = 2024


def _numbered(prefix: str, most: int) -> ColumnGenerator:
    return concat_parts(f"{prefix} ", whole(1, most))


def _timestamp_in_year(year: int) -> ColumnGenerator:
    return generate.timestamp_between(
        datetime(year, 1, 1), datetime(year, 12, 31, 23, 59, 59)
    )


def _attribute_generators() -> dict[str, ColumnGenerator]:
    """Returns generators for the columns that are neither ids nor enumerated categories."""
    event_date = generate.date_between(date(EVENT_YEAR, 1, 1), date(EVENT_YEAR, 12, 31))
    return {
        "first_name": pattern("?????"),
        "last_name": pattern("???????"),
        "doctors.age": whole(23, 100),
        "email": concat_parts("doctor", serial(), "@example.org"),
        "specialization": _numbered("Specialty", 20),
        "graduation_year": whole(1980, LAST_HIRING_YEAR),
        "university_grade": one_of("ABCD"),
        "educational_degree": _numbered("Degree", 4),
        "hire_year": whole(col("graduation_year"), LAST_HIRING_YEAR),
        "years_of_experience": whole(1, 40),
        "rating_avg": decimal(1, 5, precision=3),
        "salary": decimal(2000, 100_000, precision=10),
        "patients.age": whole(1, 90),
        "height_cm": decimal(100, 200, precision=5),
        "weight_kg": decimal(40, 200, precision=5),
        "country": _numbered("Country", 10),
        "city": _numbered("City", 200),
        "visits_count": whole(1, 100),
        "disease_name": concat_parts("Disease ", serial()),
        "department_name": _numbered("Department", 12),
        # The load appends the id, and the combined value must fit in twenty characters.
        "department_code": concat_parts("D", generate.serial_code()),
        "current_occupancy": whole(0, 200),
        "max_capacity": whole(50, 500),
        "num_staff": whole(1, 100),
        "working_hours": concat_parts(whole(6, 11), " AM - ", whole(4, 10), " PM"),
        "emergency_support": one_of(["yes", "no"]),
        "appointment_date": _timestamp_in_year(EVENT_YEAR),
        "notes": concat_parts(
            _numbered("Room", 400), ', ask for "', pattern("?????"), '"'
        ),
        "visit_date": event_date,
        "diagnosis": _numbered("Diagnosis", 500),
        "prescription_cost": decimal(10, 1000, precision=10),
        "record_date": event_date,
        "amount": decimal(10, 5000, precision=10),
        "payment_date": _timestamp_in_year(PAYMENT_YEAR),
        "transaction_id": pattern("#" * 16, unique=True),
        "workload_hours_week": whole(10, 60),
        "phone": pattern("1" + "#" * 10, unique=True),
        "workplace": concat_parts("Clinic ", serial()),
        "equipment_name": concat_parts("Device ", serial()),
    }


def _generate_model_table(
    spark: SparkSession, table: Table, rows: int, seed: int
) -> DataFrame:
    generators = _attribute_generators()

    def get_generator(field: Field) -> ColumnGenerator:
        if table.key == (field.name,):
            return serial()
        if field.parent and table.key[1:] == (field.name,):
            return generate.unique_within(table.key[0])
        if field.parent:
            return whole(1, max(rows, 1), "bigint")
        if field.listed:
            return one_of(field.listed)
        return generators.get(f"{table.name}.{field.name}") or generators[field.name]

    columns = {
        "position": serial(),
        **{field.given_name: get_generator(field) for field in table.fields},
    }
    return generate.generate_table(spark, columns, rows, seed, name=table.name)


def generate_database(
    spark: SparkSession, rows: int, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generates `rows` rows for each of the thirteen tables and writes them to `<table>.csv`.

    The data satisfies all validation rules and key constraints, so `load_database` inserts every
    row without repairs. The same seed gives the same rows on any cluster. Returns the `csv_line`
    for each table and `position`.
    """
    if rows < 0:
        raise ValueError("rows must not be negative")
    tables = {
        name: _generate_model_table(spark, table, rows, seed)
        for name, table in TABLES.items()
    }

    def write_table(name: str) -> DataFrame:
        output_df = tables[name].drop("position")
        write_csv(output_df, f"{output}/{name}.csv")
        return tables[name].select(
            "position", csv_line(output_df.columns).alias("csv_line")
        )

    return union_with_label(
        dict(zip(tables, run_concurrently(spark, write_table, tables)))
    )


def generate_test_database(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Runs `generate_database` with the source's `patients` row count as the size of each table."""
    rows = open_source(spark, source)["patients"].count()
    return generate_database(
        spark, rows, output or new_scratch_path(spark, "test-database"), seed
    )
