"""Canonical views of doctors, patients, payments and the other tables used by reports.

Source files contain duplicate and invalid rows. Doctors, patients and departments are deduplicated
by id, keeping the first row. An event (a payment, visit, appointment or treatment record) is *valid*
if it has its required identifying and date values, and *clean* if it is the first valid row for its
id.

`filter_valid_events` checks each row independently, so it also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, elt, lit, timestamp_add

from wardbook import model
from wardbook.model import BATCH_NO, ROW_SEQ, Table
from wardbook.operators.clean import (
    drop_missing,
    filter_valid,
    coerce_table_columns,
    require_columns,
)
from wardbook.operators.dedup import dedup_keep_first
from wardbook.operators.joins import find_hot_keys, lookup_join
from wardbook.sources.tables import Source, open_source

# Columns that must be populated for an event to be valid.
REQUIRED_COLUMNS = {
    "payments": (
        "payment_id",
        "patient_id",
        "method",
        "amount",
        "payment_date",
        "payment_status",
    ),
    "visits": ("visit_id", "patient_id", "visit_date"),
    "appointments": ("appointment_id", "doctor_id", "patient_id", "appointment_date"),
    "medical_records": (
        "record_id",
        "patient_id",
        "doctor_id",
        "department_id",
        "record_date",
    ),
    "admissions": ("admission_id", "patient_id", "department_id", "admitted_at"),
    "bookings": ("booking_id", "doctor_id", "starts_at", "duration_minutes"),
}


def _select_with_metadata(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Selects the given columns, plus the `row_seq` and `batch_no` metadata columns if present."""
    metadata_columns = [name for name in (ROW_SEQ, BATCH_NO) if name in rows.columns]
    return require_columns(rows, columns).select(
        *dict.fromkeys([*metadata_columns, *columns])
    )


def filter_valid_events(rows: DataFrame, table: Table, *columns: str) -> DataFrame:
    """Returns valid events, with the required and requested columns cast to their schema types."""
    required_fields = [table[name] for name in REQUIRED_COLUMNS[table.name]]
    required_names = [field.name for field in required_fields]
    typed_df = coerce_table_columns(
        _select_with_metadata(rows, [*required_names, *columns]),
        table,
        tested=required_names,
    )
    return filter_valid(
        drop_missing(typed_df, required_names),
        domains={field.name: field.listed for field in required_fields if field.listed},
        minimums={
            field.name: field.minimum
            for field in required_fields
            if field.minimum is not None
        },
    )


def encode_categories(rows: DataFrame, table: Table) -> DataFrame:
    """Encodes the validated categorical columns as small integers.

    Spark deduplicates fixed-width rows with a hash aggregate, but has to sort rows with strings.
    """
    return rows.withColumns(
        {
            name: array_position(lit(list(values)), col(name)).cast("tinyint")
            for name, values in _get_validated_categories(rows, table).items()
        }
    )


def decode_categories(rows: DataFrame, table: Table) -> DataFrame:
    """Restores the string values encoded by `encode_categories`."""
    categories = _get_validated_categories(rows, table).items()
    return rows.withColumns(
        {name: elt(name, *map(lit, values)) for name, values in categories}
    )


def _get_validated_categories(
    rows: DataFrame, table: Table
) -> dict[str, Sequence[str]]:
    fields = (
        table[name] for name in REQUIRED_COLUMNS[table.name] if name in rows.columns
    )
    return {field.name: field.listed for field in fields if field.listed}


class HospitalViews:
    """Clean, typed views of a source. Each takes the names of additional columns to read.

    A table without `row_seq`, such as a loaded table, is assumed to be deduplicated already.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.tables = open_source(spark, source)

    def rows(self, table: Table, *columns: str) -> DataFrame:
        """Returns all rows, including duplicates, casting the given columns to their schema types."""
        return coerce_table_columns(
            _select_with_metadata(self.tables[table.name], columns), table
        )

    def as_given(self, table: Table, *columns: str) -> DataFrame:
        """Returns the first row per complete primary key, without casting the given columns."""
        rows = _select_with_metadata(self.tables[table.name], [*table.key, *columns])
        return _dedup_by_primary_key(drop_missing(rows, table.key), table).drop(
            ROW_SEQ, BATCH_NO
        )

    def entities(self, table: Table, *columns: str) -> DataFrame:
        """Returns the first row per complete primary key, with columns cast to their schema types."""
        rows = drop_missing(self.rows(table, *table.key, *columns), table.key)
        return _dedup_by_primary_key(rows, table).drop(ROW_SEQ, BATCH_NO)

    def events(self, table: Table, *columns: str) -> DataFrame:
        """Returns the valid, deduplicated rows of an event table."""
        valid_df = filter_valid_events(self.tables[table.name], table, *columns)
        if not _get_validated_categories(valid_df, table):
            return _dedup_by_primary_key(valid_df, table)
        return decode_categories(
            _dedup_by_primary_key(encode_categories(valid_df, table), table), table
        )

    def doctors(self, *columns: str) -> DataFrame:
        return self.entities(model.DOCTORS, *columns)

    def patients(self, *columns: str) -> DataFrame:
        return self.entities(model.PATIENTS, *columns)

    def departments(self, *columns: str) -> DataFrame:
        return self.entities(model.DEPARTMENTS, *columns)

    def payments(self, *columns: str) -> DataFrame:
        return self.events(model.PAYMENTS, *columns)

    def payments_with(
        self, lookups: Mapping[str, DataFrame], *columns: str
    ) -> DataFrame:
        """Joins clean payments to `lookups`, a map from join key to a table unique on that key."""
        payments = self.payments(*lookups, *columns)
        hot_keys = find_hot_keys(self.tables[model.PAYMENTS.name], list(lookups))
        for join_key, lookup_df in lookups.items():
            payments = lookup_join(
                payments, lookup_df, join_key, hot=hot_keys[join_key]
            )
        return payments

    def visits(self) -> DataFrame:
        return self.events(model.VISITS)

    def appointments(self) -> DataFrame:
        return self.events(model.APPOINTMENTS)

    def bookings(self, *columns: str) -> DataFrame:
        """Returns clean bookings with a derived `ends_at` timestamp."""
        ends_at = timestamp_add("MINUTE", "duration_minutes", "starts_at")
        return self.events(model.BOOKINGS, *columns).withColumn("ends_at", ends_at)

    def records(self, *columns: str) -> DataFrame:
        return self.events(model.MEDICAL_RECORDS, *columns)

    def disease_links(self) -> DataFrame:
        """Returns all complete (`patient_id`, `disease_name`) pairs, including duplicates."""
        columns = ["patient_id", "disease_name"]
        return drop_missing(
            self.rows(model.DISEASE_FINDINGS, *columns), columns
        ).select(*columns)


def _dedup_by_primary_key(rows: DataFrame, table: Table) -> DataFrame:
    return dedup_keep_first(rows, table.key) if ROW_SEQ in rows.columns else rows
