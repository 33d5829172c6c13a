"""Schema alignment, casting, cleaning and filtering. Only `find_domain_violations` shuffles."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from wardbook.errors import MissingColumnsError
from wardbook.functions.values import (
    all_not_null,
    is_phone,
    month_key,
    normalized,
    extract_phone_digits,
    quoted,
    parse_boolean,
    read_field,
    parse_number,
    parse_temporal,
    trim_whitespace,
)
from wardbook.model import ID_TYPE, ROW_SEQ, TIMESTAMP_TYPE, LoadTimeDefault, Table

ALL = "All"

# Codegen emits one Java method per generator, and the JIT skips methods over 8,000 bytes.
_VALUES_PER_GENERATOR = 4


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but for expensive expressions that a downstream filter references.

    Spark would inline each expression into every predicate that uses it. Emitting the values from
    a single-row generator evaluates them once, while filters on other columns still push down.
    """
    if not columns:
        return df
    temp_names = {name: f"_once{i}" for i, name in enumerate(columns)}
    expressions = [value.alias(temp_names[name]) for name, value in columns.items()]
    result_df = df
    for start in range(0, len(expressions), _VALUES_PER_GENERATOR):
        chunk = expressions[start : start + _VALUES_PER_GENERATOR]
        result_df = result_df.select("*", inline(array(struct(*chunk))))
    projection = {name: quoted(name) for name in df.columns}
    projection |= {
        name: col(temp_name).alias(name) for name, temp_name in temp_names.items()
    }
    return result_df.select(*projection.values())


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Returns `df` unchanged, or raises `MissingColumnsError` listing all missing columns."""
    present = set(df.columns)
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(missing)
    return df


def conform_columns(
    df: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Renames, validates and orders columns, adding missing optional ones as null strings."""
    df = require_columns(
        df.withColumnsRenamed(dict(rename)) if rename else df, required
    )
    present = set(df.columns)
    return df.select(
        *(
            quoted(name) if name in present else lit(None).cast("string").alias(name)
            for name in (*required, *optional)
        )
    )


def apply_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Adds missing columns that have a default. Nulls in existing columns are not filled."""
    load_time = lit(now.isoformat(" ", "seconds")).cast(TIMESTAMP_TYPE)
    present = set(df.columns)
    return df.withColumns(
        {
            f.name: (
                load_time if f.default is LoadTimeDefault.LOAD_TIME else lit(f.default)
            ).cast(f.type)
            for f in table.fields
            if f.default is not None and f.name not in present
        }
    )


def _uncoerced_columns_as_text(
    df: DataFrame, types: Mapping[str, str]
) -> dict[str, Column]:
    """Returns a string cast for each column of `df` whose type differs from its target type."""
    return {
        name: col(quoted(name)).cast("string")
        for name, dtype in df.dtypes
        if name in types and dtype != types[name]
    }


def coerce_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parses columns as the given numeric types, or null if invalid. Skips missing columns."""
    raw_cols = _uncoerced_columns_as_text(df, types)
    parsed_cols = {
        name: parse_number(text, types[name]) for name, text in raw_cols.items()
    }
    return df.withColumns(parsed_cols) if parsed_cols else df


def coerce_temporal(
    df: DataFrame, types: Mapping[str, str], formats: Sequence[str] = ()
) -> DataFrame:
    """Parses columns as `date` or `timestamp_ntz`, trying ISO format first and then `formats`."""
    raw_cols = _uncoerced_columns_as_text(df, types)
    return df.withColumns(
        {c: parse_temporal(raw_cols[c], types[c], formats) for c in raw_cols}
    )


def coerce_boolean(df: DataFrame, column: str) -> DataFrame:
    """Parses a column as a boolean. Invalid values become null."""
    raw_cols = _uncoerced_columns_as_text(df, {column: "boolean"})
    return df.withColumns(
        {name: parse_boolean(text) for name, text in raw_cols.items()}
    )


def normalize_text(
    df: DataFrame,
    columns: Sequence[str],
    strip: bool = True,
    lower: bool = True,
    synonyms: Mapping[str, str] | None = None,
) -> DataFrame:
    """Trims, lowercases and replaces synonyms. Nulls and unmapped values pass through."""
    return df.withColumns(
        {
            name: normalized(col(quoted(name)), strip, lower, synonyms)
            for name in columns
        }
    )


def coerce_table_columns(
    df: DataFrame, table: Table, tested: Collection[str] = ()
) -> DataFrame:
    """Cleans and casts the table's columns that are present in `df`.

    `tested` lists the columns that a downstream filter references; see `with_columns_once`.
    """
    dtypes, parsed_cols = dict(df.dtypes), {}
    for field in table.fields:
        needs_cleaning = (
            field.trim or field.listed or field.synonyms or field.blank_is_null
        )
        if field.name in dtypes and (
            dtypes[field.name] != field.type or needs_cleaning
        ):
            parsed_cols[field.name] = read_field(field)
    deferred = {
        name: parsed_cols.pop(name) for name in list(parsed_cols) if name not in tested
    }
    df = with_columns_once(df, parsed_cols)
    return df.withColumns(deferred) if deferred else df


def conform_to_table(
    df: DataFrame, table: Table, now: datetime, rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Aligns a source file with a table's schema by column name, keeping `row_seq`.

    A missing column gets its default, or null if it is optional; any other missing columns are
    reported in a single `MissingColumnsError`. IDs and columns with a default are cast so that
    files with and without them share a schema. All other values are left unchanged.
    """
    df = apply_defaults(df.withColumnsRenamed(dict(rename or {})), table, now)
    required = [field.name for field in table.fields if field.required]
    optional = [field.name for field in table.fields if not field.required]
    df = conform_columns(df, [ROW_SEQ, *required], optional)
    to_cast = [
        field
        for field in table.fields
        if field.type == ID_TYPE or field.default is not None
    ]
    df = coerce_numeric(df, {f.name: f.type for f in to_cast if f.is_number})
    df = coerce_temporal(
        df, {f.name: f.type for f in to_cast if f.type in ("date", TIMESTAMP_TYPE)}
    )
    for field in to_cast:
        if field.type == "boolean":
            df = coerce_boolean(df, field.name)
    return df.select(ROW_SEQ, *table.columns)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    return df.filter(all_not_null(map(quoted, columns)))


def filter_valid(
    df: DataFrame,
    domains: Mapping[str, Sequence[str]] | None = None,
    minimums: Mapping[str, int | Decimal] | None = None,
) -> DataFrame:
    """Keeps rows that pass the allowed-value and minimum checks. Nulls fail both checks."""
    for name, allowed in (domains or {}).items():
        df = df.filter(col(name).isin(*allowed))
    for name, minimum in (minimums or {}).items():
        df = df.filter(col(name) >= minimum)
    return df


def find_domain_violations(
    df: DataFrame,
    column: str,
    allowed: Sequence[str],
    by: Sequence[str] = (),
    order: str = ROW_SEQ,
) -> DataFrame:
    """Returns each `bad_value` not in `allowed`, including null, with its count and first row."""
    return (
        df.filter(~col(column).isin(*allowed).eqNullSafe(True))
        .groupBy(*by, col(column).alias("bad_value"))
        .agg(count("*").alias("row_count"), F.min(order).alias(f"first_{order}"))
    )


def filter_valid_phones(df: DataFrame, column: str) -> DataFrame:
    """Trims phone numbers and keeps only rows with exactly eleven digits (strict policy)."""
    phone = col(quoted(column))
    return with_columns_once(df, {column: trim_whitespace(phone)}).filter(
        is_phone(phone)
    )


def clean_phones(df: DataFrame, column: str) -> DataFrame:
    """Extracts each phone's last eleven digits, or null if there are fewer (lenient policy)."""
    return df.withColumn(column, extract_phone_digits(quoted(column)))


def with_month_key(df: DataFrame, column: str, name: str = "month_year") -> DataFrame:
    """Adds the month of a date or timestamp column as `yyyy-MM`."""
    return df.withColumn(name, month_key(col(quoted(column))))


def matches_selection(selection: Mapping[str, str | None]) -> Column:
    """Builds a predicate that matches all selected values. `"All"` or `None` disables a filter."""
    condition = lit(True)
    for name, value in selection.items():
        if value not in (ALL, None):
            condition &= col(name) == value
    return condition


def filter_by_selection(
    df: DataFrame, selection: Mapping[str, str | None]
) -> DataFrame:
    """Keeps the rows that satisfy `matches_selection`."""
    return df.filter(matches_selection(selection))
