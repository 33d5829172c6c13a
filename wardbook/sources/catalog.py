"""Create and discover tables in the Spark catalog."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, octet_length

from wardbook.errors import TABLE_ERRORS, summarize_error
from wardbook.functions.values import quoted
from wardbook.model import Table
from wardbook.session import run_concurrently
from wardbook.sources.files import Location
from wardbook.sources.frames import create_report_df

log = logging.getLogger(__name__)

LOAD = "load_no"

_LOCATION_PROPERTY = "wardbook.home"


def literal(text: str) -> str:
    """Quote `text` as a DDL string literal, escaping special and non-printable characters."""
    escaped_chars = (
        c if c.isprintable() and c not in "\\'$" else f"\\U{ord(c):08X}" for c in text
    )
    return "'" + "".join(escaped_chars) + "'"


def create_tables(
    spark: SparkSession, database: str, tables: Iterable[Table], location: str
) -> None:
    """Create the database and its typed tables, partitioned by `load_no`, if they do not exist.

    Raises `ValueError` if one of the tables exists and does not belong to `location`.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(location)}"
    )
    existing_tables = list_base_tables(spark, database)
    for table in tables:
        name = f"{quoted(database)}.{table.name}"
        path = f"{location}/{table.name}/catalog"
        if table.name not in existing_tables:
            Location(spark, path).make_folder()
            spark.sql(
                f"CREATE TABLE {name} ({table.schema}, {LOAD} int) USING parquet"
                f" PARTITIONED BY ({LOAD}) LOCATION {literal(path)}"
                f" TBLPROPERTIES ('{_LOCATION_PROPERTY}' = {literal(path)})"
            )
        elif (
            spark.sql(f"SHOW TBLPROPERTIES {name} ('{_LOCATION_PROPERTY}')")
            .first()
            .value
            != path
        ):
            raise ValueError(f"{name} exists and does not show the table at {path}")


def add_load_partitions(
    spark: SparkSession, database: str, table: str, load_paths: Mapping[int, str]
) -> None:
    """Register completed load directories as table partitions in one atomic catalog change."""
    partitions = " ".join(
        f"PARTITION ({LOAD} = {load_no}) LOCATION {literal(path)}"
        for load_no, path in load_paths.items()
    )
    if partitions:
        spark.sql(
            f"ALTER TABLE {quoted(database)}.{quoted(table)} ADD IF NOT EXISTS {partitions}"
        )


def append_rows(df: DataFrame, table: str) -> None:
    """Append to a regular catalog table by column name, creating it if absent. NaN becomes null."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    cleaned_df = df.withColumns(
        {name: nanvl(quoted(name), lit(None)) for name in float_columns}
    )
    cleaned_df.write.saveAsTable(table, mode="append")


def list_base_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted names of a database's tables, excluding views."""

    def list_names(object_type: str) -> set[str]:
        entries = spark.sql(f"SHOW {object_type} IN {quoted(database)}").collect()
        return {name for _, name, is_temporary in entries if not is_temporary}

    return sorted(list_names("TABLES") - list_names("VIEWS"))


def open_database(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return a lazy DataFrame for each base table in a database, keyed by table name."""
    names = list_base_tables(spark, database)
    return {name: spark.table(f"{quoted(database)}.{quoted(name)}") for name in names}


@dataclass(frozen=True)
class Snapshot:
    """The result of reading a set of tables.

    Attributes:
        tables: The readable tables by name, usable as the source of any job.
        errors: The error message for each table that could not be read.
        shapes: One row per table with its `status`, `row_count` and `column_count`.
    """

    tables: dict[str, DataFrame]
    errors: dict[str, str]
    shapes: DataFrame


def take_snapshot(
    spark: SparkSession, names: Iterable[str], read_table: Callable[[str], DataFrame]
) -> Snapshot:
    """Run a full scan of each named table, logging and skipping any that fail."""
    tables, errors = {}, {}

    def scan_table(name: str) -> dict:
        try:
            df = read_table(name)
            # Read every column: a plain count uses only file footers and would miss corrupt values.
            string_columns = (
                col(quoted(column)).cast("string") for column in df.columns
            )
            count = df.agg(
                F.count("*"), *(F.max(octet_length(c)) for c in string_columns)
            ).first()[0]
            shape = {"row_count": count, "column_count": len(df.columns)}
        except TABLE_ERRORS as error:
            errors[name] = summarize_error(error)
            log.error("could not read %s: %s", name, errors[name])
            return {"table_name": name, "status": "failed"}
        tables[name] = df
        return {"table_name": name, "status": "loaded", **shape}

    shapes = run_concurrently(spark, scan_table, names)
    schema = "table_name string, status string, row_count bigint, column_count int"
    return Snapshot(
        dict(sorted(tables.items())), errors, create_report_df(spark, shapes, schema)
    )


def snapshot_tables(
    spark: SparkSession,
    database: str,
    limit: int | None = None,
    exclude: Collection[str] = (),
) -> Snapshot:
    """Discover and read a catalog database's base tables, up to `limit` rows each if given."""

    def read_table(name: str) -> DataFrame:
        df = spark.table(f"{quoted(database)}.{quoted(name)}")
        return df if limit is None else df.limit(limit)

    names = [name for name in list_base_tables(spark, database) if name not in exclude]
    return take_snapshot(spark, names, read_table)
