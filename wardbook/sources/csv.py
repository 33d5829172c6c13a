"""UTF-8 CSV with headers: a strict order-preserving reader, a lenient reader, and writers."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from wardbook.errors import (
    TABLE_ERRORS,
    MalformedFileError,
    MissingColumnsError,
    summarize_error,
)
from wardbook.functions.values import quoted
from wardbook.model import BATCH_NO, ROW_SEQ
from wardbook.operators.clean import coerce_numeric
from wardbook.session import run_concurrently
from wardbook.sources.files import Location
from wardbook.sources.lines import QUOTED_TEXT_PATTERN, CsvLines
from wardbook.sources.records import (
    FILE_POSITION,
    LAYOUT,
    PATH,
    POSITION,
    RECORD,
    read_records,
)
from wardbook.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# A record's field count minus its header's; negative if the record has too few fields.
SURPLUS_FIELDS = "surplus_fields"

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Strings that represent a missing value in source exports.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

_FIELD_AND_COMMA_PATTERN = f'("{QUOTED_TEXT_PATTERN}"|[^,]*+),'
_BATCH_FOLDER_PATTERN = re.compile(rf"{BATCH_NO}=(\d+)")


def scan_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read `write_csv` output as string columns, unordered, with one task per file.

    The read fails if a header differs from `columns` or a record has the wrong number of fields.
    """
    Location(spark, path).require()
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    if columns is not None:
        reader = reader.schema(", ".join(f"{quoted(name)} string" for name in columns))
    return reader.csv(path, mode="FAILFAST")


def csv_batches(spark: SparkSession, path: str) -> dict[int, CsvLines]:
    """Return the files of each `batch_no=N` partition. An unpartitioned `path` is batch 1."""
    matches = filter(
        None, map(_BATCH_FOLDER_PATTERN.fullmatch, Location(spark, path).names())
    )
    batch_paths = {int(match[1]): f"{path}/{match[0]}" for match in matches} or {
        1: path
    }
    return {
        batch_no: CsvLines(spark, batch_paths[batch_no])
        for batch_no in sorted(batch_paths)
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    optional: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV batches, adding `batch_no` and each record's `position` within its batch.

    A batch is a file or a directory tree, ordered as described in `CsvLines`. Files of any size are
    read in parallel and parsed once into a scratch table. Empty strings become null, and short
    records are padded with nulls. `MalformedFileError` is raised if a record has too many fields,
    since its values cannot be mapped to columns, or if a file is modified during the read.

    Args:
        schema: The columns to read, each `string` or a numeric type; types are never inferred.
            Columns are matched by name in every file, and `MissingColumnsError` lists all those
            missing from a file. Without a schema, all files in a batch must have the same header.
        optional: Schema columns to fill with null when a file does not have them.
        rename: A mapping from alternative header names to schema column names.
    """
    df = parse_batches(csv_batches(spark, path), schema, optional, rename)
    return df.drop(PATH, FILE_POSITION, SURPLUS_FIELDS)


def parse_batches(
    batches: Mapping[int, CsvLines],
    schema: Mapping[str, str] | None = None,
    optional: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse batches like `read_csv`, also keeping `PATH`, `FILE_POSITION` and `SURPLUS_FIELDS`."""
    layout_ids: dict[tuple[str, ...], int] = {}
    for batch in batches.values():
        for header in _get_batch_headers(batch, only_one=not schema):
            layout_ids.setdefault(header, len(layout_ids))
    headers = [
        [(rename or {}).get(name, name) for name in header] for header in layout_ids
    ]
    for header in headers:
        if missing := [
            name for name in schema or () if name not in (*header, *optional)
        ]:
            raise MissingColumnsError(missing)
    schema = schema or {name: "string" for header in headers for name in header}

    def lookup_by_layout(values: Sequence[int | None]) -> Column:
        return get(lit(values).cast("array<int>"), LAYOUT)

    batch_dfs = (
        read_records(batch, layout_ids).select(lit(batch_no).alias(BATCH_NO), "*")
        for batch_no, batch in batches.items()
    )
    width = lookup_by_layout([len(header) for header in headers])
    field_indices = {
        c: lookup_by_layout([h.index(c) if c in h else None for h in headers])
        for c in schema
    }
    df = _split_fields(
        reduce(DataFrame.union, batch_dfs), RECORD, width, field_indices, marks=[""]
    ).drop(LAYOUT)
    df = coerce_numeric(
        df, {c: dtype for c, dtype in schema.items() if dtype != "string"}
    )

    observation = Observation()
    scratch_path = new_scratch_path(df.sparkSession, "csv")
    malformed_location = when(
        col(SURPLUS_FIELDS) > 0, struct(BATCH_NO, POSITION, FILE_POSITION, PATH)
    )
    df.observe(observation, F.min(malformed_location).alias("bad")).write.parquet(
        scratch_path
    )
    for batch in batches.values():
        batch.require_unchanged()
    if layout_ids and (first_malformed := observation.get.get("bad")):
        raise MalformedFileError(
            f"record {first_malformed[2]} of {first_malformed[3]} has too many fields"
        )
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def read_csv_lenient(
    spark: SparkSession, source: str | CsvLines, with_surplus: bool = False
) -> DataFrame:
    """Read ragged CSV using the rules of `split_lines`. Quoted fields may contain line breaks.

    `with_surplus` adds `SURPLUS_FIELDS` and keeps records with extra fields for callers to filter.
    """
    source = source if isinstance(source, CsvLines) else CsvLines(spark, source)
    if not (headers := _get_batch_headers(source, only_one=True)):
        raise MalformedFileError(f"{source.path} has no header")
    records_df = read_records(source, {}).select(RECORD)
    return split_lines(records_df, RECORD, headers[0], with_surplus=with_surplus)


def _get_batch_headers(batch: CsvLines, only_one: bool) -> list[tuple[str, ...]]:
    headers = list(
        dict.fromkeys(file.header for file in batch.files.values() if file.header)
    )
    if only_one and len(headers) > 1:
        raise MalformedFileError(f"the files of {batch.path} have different headers")
    return headers


def split_lines(
    lines_df: DataFrame,
    line_col: str,
    header: Sequence[str],
    columns: Sequence[str] = (),
    with_surplus: bool = False,
) -> DataFrame:
    """Replace a column of CSV lines with a string column per name in `columns` (default: `header`).

    Null and empty lines are dropped, as are lines with extra fields unless `with_surplus` is set.
    Short lines are padded with nulls, and values in `NULL_MARKERS` become null.
    """
    field_indices = {name: lit(header.index(name)) for name in columns or header}
    lines_df = lines_df.filter(col(quoted(line_col)) != "")
    parsed_df = _split_fields(
        lines_df, line_col, lit(len(header)), field_indices, NULL_MARKERS
    )
    return (
        parsed_df
        if with_surplus
        else parsed_df.filter(col(SURPLUS_FIELDS) <= 0).drop(SURPLUS_FIELDS)
    )


def _split_fields(
    lines_df: DataFrame,
    line_col: str,
    width: Column,
    field_indices: Mapping[str, Column],
    marks: Sequence[str],
) -> DataFrame:
    """Replace `line_col` with the fields at `field_indices` and a `SURPLUS_FIELDS` column.

    Values in `marks` become null. Spark's CSV parse modes cannot distinguish a short line from one
    whose extra fields are empty, so the fields are split and counted here.
    """
    line = col(quoted(line_col))
    other_cols = [quoted(name) for name in lines_df.columns if name != line_col]
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN)
    )
    fields = when(line.contains('"'), regex_fields).otherwise(split(line, ","))

    def parse_field(field: Column) -> Column:
        is_missing = field.isin(*marks, *(f'"{marker}"' for marker in marks))
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(is_missing, None).when(field.like('"%"'), unquoted).otherwise(field)

    selected_fields = array(
        *(get("_fields", index) for index in field_indices.values())
    ).cast("array<string>")
    surplus = size("_fields") - width
    value_cols = (col("_values")[i].alias(name) for i, name in enumerate(field_indices))
    return (
        lines_df.select(*other_cols, explode(array(fields)).alias("_fields"))
        .select(
            *other_cols,
            transform(selected_fields, parse_field).alias("_values"),
            surplus.alias(SURPLUS_FIELDS),
        )
        .select(*other_cols, *value_cols, SURPLUS_FIELDS)
    )


def csv_line(columns: Sequence[str]) -> Column:
    """Serialize the columns as one CSV line, quoting where needed. Nulls become empty fields."""

    def format_field(name: str) -> Column:
        text = coalesce(col(quoted(name)).cast("string"), lit(""))
        quoted_text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[",\r\n]'), quoted_text).otherwise(text)

    return concat_ws(",", *map(format_field, columns))


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV to a new directory. All values but empty strings round-trip through `read_csv`."""
    if len(df.columns) == 1:
        # A null in the only column yields a blank line, which readers skip; empty strings are quoted.
        df = df.select(df[0].cast("string")).fillna("")
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    )
    writer.partitionBy(*partition_by).csv(path)


def write_csv_batches(df: DataFrame, path: str) -> None:
    """Write CSV partitioned by batch. Only file names and line order preserve the source order."""
    write_csv(
        df.orderBy(BATCH_NO, ROW_SEQ).drop(ROW_SEQ), path, partition_by=[BATCH_NO]
    )


def export_csv(tables: Mapping[str, DataFrame], directory: str) -> dict[str, str]:
    """Write each table to `directory/<name>` and return an error message for each failed table."""

    def export_table(name: str) -> str | None:
        try:
            write_csv(tables[name], f"{directory}/{name}")
        except TABLE_ERRORS as error:
            log.error("could not export %s: %s", name, summarize_error(error))
            return summarize_error(error)
        return None

    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    errors = zip(tables, run_concurrently(spark, export_table, tables))
    return {name: error for name, error in errors if error}
