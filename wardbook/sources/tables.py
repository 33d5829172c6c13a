"""Input sources for jobs: a directory of Parquet or CSV tables, or a mapping of named DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, reduce
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, raise_error, when, xxhash64
from pyspark.sql.types import StructType

from wardbook.functions.values import quoted
from wardbook.model import BATCH_NO, FEEDS, ID_TYPE, ALL_SOURCE_SCHEMAS, ROW_SEQ, Table
from wardbook.operators.clean import coerce_numeric, conform_columns, require_columns
from wardbook.session import run_concurrently
from wardbook.sources.csv import SURPLUS_FIELDS, csv_batches, parse_batches
from wardbook.sources.files import Location
from wardbook.sources.lines import CsvLines, Fingerprint
from wardbook.sources.records import FILE_POSITION, PATH, POSITION

Source = str | Mapping[str, DataFrame]

# A CSV record's `row_seq` is `(batch_no - 1) * ROWS_PER_BATCH + position`.
ROWS_PER_BATCH = 10**12

_SUFFIXES = (".parquet", ".csv", ".csv.gz", ".csv.bz2", "")


class Folder(Mapping[str, DataFrame]):
    """The tables in a directory, loaded lazily on first access.

    A table is `<name>.parquet`, or else CSV: `<name>.csv`, optionally with a `.gz` or `.bz2` suffix,
    or a directory `<name>` with one `batch_no=N` partition per batch. For CSV, `row_seq` and
    `batch_no` are derived from each record's position in the files. Tables are snapshots as of
    first access; create a new `Folder` to pick up later batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._opened: dict[tuple, Any] = {}
        self._opening: dict[tuple, Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        df = self.records(name)
        return (
            df.drop(POSITION, PATH, FILE_POSITION, SURPLUS_FIELDS)
            if PATH in df.columns
            else df
        )

    def __contains__(self, name: object) -> bool:
        return (name,) in self._opened or self._find(str(name)) is not None

    def __iter__(self) -> Iterator[str]:
        names = Location(self.spark, self.path).names()
        return iter(
            dict.fromkeys(reduce(str.removesuffix, _SUFFIXES, name) for name in names)
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def records(self, name: str, batch_numbers: Sequence[int] = ()) -> DataFrame:
        """Return the table. For CSV, keep record metadata and read only `batch_numbers`, if given."""
        return self._once(
            (name, *batch_numbers), lambda: self._open(name, batch_numbers)
        )

    def csv_batches(self, name: str) -> dict[int, CsvLines]:
        """Return a CSV table's files by batch number."""
        return self._once(
            (name, "files"), lambda: csv_batches(self.spark, self.csv_path(name))
        )

    def csv_path(self, name: str) -> str | None:
        """Return the table's path if it is stored as CSV, otherwise None."""
        location = self._find(name)
        return (
            location.text
            if location and not location.text.endswith(".parquet")
            else None
        )

    def _once(self, key: tuple, loader: Callable[[], Any]) -> Any:
        with self._opening.setdefault(key, Lock()):
            if key not in self._opened:
                self._opened[key] = loader()
            return self._opened[key]

    def _find(self, name: str) -> Location | None:
        candidates = (
            Location(self.spark, f"{self.path}/{name}{suffix}") for suffix in _SUFFIXES
        )
        return next((location for location in candidates if location.exists()), None)

    def _open(self, name: str, batch_numbers: Sequence[int]) -> DataFrame:
        location = self._find(name)
        if location is None:
            raise FileNotFoundError(f"input not found: no table {name} in {self.path}")
        if not location.text.endswith(".parquet"):
            return self._csv(name, batch_numbers)
        schema = _read_parquet_schema(self.spark, location.text, location.version())
        return self.spark.read.schema(schema).parquet(location.text)

    def _csv(self, name: str, batch_numbers: Sequence[int]) -> DataFrame:
        batches = self.csv_batches(name)
        df = parse_batches(
            {n: batches[n] for n in batch_numbers or batches}, **get_csv_read_args(name)
        )
        overflow_error = raise_error(
            f"a batch may hold at most {ROWS_PER_BATCH} records"
        )
        position = when(col(POSITION) > ROWS_PER_BATCH, overflow_error).otherwise(
            col(POSITION)
        )
        batch_offset = (col(BATCH_NO) - 1).cast("bigint") * ROWS_PER_BATCH
        return df.select((batch_offset + position).alias(ROW_SEQ), "*")


class CsvTreeSource(Folder):
    """A single-table, single-batch source: a CSV file or directory tree in code-point path order."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(spark, path)
        self._name, self._files = name, CsvLines(spark, self.path, natural_order=False)
        if not self._files.files:
            raise FileNotFoundError(f"input not found: no file in {self.path}")

    def __iter__(self) -> Iterator[str]:
        return iter([self._name])

    def csv_batches(self, name: str) -> dict[int, CsvLines]:
        return {1: self._files}

    def _find(self, name: str) -> Location | None:
        return Location(self.spark, self.path) if name == self._name else None


def get_csv_read_args(name: str) -> dict:
    """Return the `read_csv` keyword arguments for a table. Unknown tables are read as strings."""
    if name not in FEEDS:
        return {"schema": ALL_SOURCE_SCHEMAS.get(name)}
    feed = FEEDS[name]
    return {
        "schema": {field.given_name: field.given_type for field in feed.fields},
        "optional": feed.omittable,
        "rename": {
            target_name: source_name
            for source_name, target_name in feed.renames.items()
        },
    }


@lru_cache(maxsize=256)
def _read_parquet_schema(
    spark: SparkSession, path: str, version: tuple[int, int]
) -> StructType:
    """Read a Parquet schema, cached per table version because reading a footer runs a Spark job."""
    return spark.read.parquet(path).schema


def open_source(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    """Return the source's tables by name."""
    return source if isinstance(source, Mapping) else Folder(spark, source)


def list_table_names(tables: Mapping[str, DataFrame]) -> list[str]:
    """List all tables to process. For a `Folder`, include only the hospital's feeds."""
    if not isinstance(tables, Folder):
        return list(tables)
    return list(
        dict.fromkeys(resolve_source_table(tables, feed) for feed in FEEDS.values())
    )


def resolve_source_table(tables: Mapping[str, DataFrame], table: Table) -> str:
    """Return the source table name for `table`. Phones and workplaces may come from `contacts`."""
    return table.source if table.kind and table.name not in tables else table.name


def get_feed_rows(tables: Mapping[str, DataFrame], table: Table) -> DataFrame:
    """Return a table's rows from its resolved source table, using the target column names."""
    if resolve_source_table(tables, table) != table.name:
        df = require_columns(tables[table.source], ["kind"]).filter(
            col("kind") == table.kind
        )
    else:
        df = tables[table.name]
    return df.withColumnsRenamed(table.renames) if table.renames else df


def read_feed(tables: Mapping[str, DataFrame], table: Table) -> DataFrame:
    """Read a table's source rows and conform them to its declared schema.

    A missing input raises `FileNotFoundError`, and missing columns raise `MissingColumnsError`.
    """
    required_cols = [
        name
        for name in (ROW_SEQ, BATCH_NO, *table.columns)
        if name not in table.omittable
    ]
    df = conform_columns(get_feed_rows(tables, table), required_cols, table.omittable)
    df = coerce_numeric(
        df, {field.name: ID_TYPE for field in table.fields if field.type == ID_TYPE}
    )
    column_types = {ROW_SEQ: "bigint", BATCH_NO: "int"} | {
        field.name: field.given_type for field in table.fields
    }
    return df.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in column_types.items())
    )


def get_batch_fingerprints(
    tables: Mapping[str, DataFrame], table: Table
) -> dict[int, Fingerprint]:
    """Return the fingerprint of each of a table's batches, by ascending batch number.

    CSV files are hashed line by line, in order, so a batch that does not need loading is never
    parsed. Other sources store row order in `row_seq`, so a sum of row hashes is order-sensitive.
    """
    if _get_csv_path(tables, table):
        batches = tables.csv_batches(resolve_source_table(tables, table))
        return dict(
            zip(
                batches,
                run_concurrently(tables.spark, CsvLines.fingerprint, batches.values()),
            )
        )
    df = read_feed(tables, table)
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent null column.
    hash_inputs = (
        expr for name in map(quoted, df.columns) for expr in (name, isnull(name))
    )
    digest = F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)")).cast("string")
    batch_stats = df.groupBy(BATCH_NO).agg(count("*"), digest).collect()
    return {batch_no: Fingerprint(*stats) for batch_no, *stats in sorted(batch_stats)}


def read_batches(
    tables: Mapping[str, DataFrame], table: Table, batch_numbers: Sequence[int]
) -> DataFrame:
    """Read a table like `read_feed`, limited to the given batches."""
    if _get_csv_path(tables, table):
        name = resolve_source_table(tables, table)
        tables = {name: tables.records(name, batch_numbers)}
    return read_feed(tables, table).filter(col(BATCH_NO).isin(*batch_numbers))


def _get_csv_path(tables: Mapping[str, DataFrame], table: Table) -> str | None:
    return (
        tables.csv_path(resolve_source_table(tables, table))
        if isinstance(tables, Folder)
        else None
    )


def count_rows_by_batch(rows: DataFrame) -> dict[int, int]:
    """Return the row count of each batch, by ascending batch number."""
    return dict(sorted(rows.groupBy(BATCH_NO).count().collect()))
