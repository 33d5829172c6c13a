"""Profile table sizes, nulls, duplicates and parse failures. Each profile scans a table once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
)

from wardbook.functions.values import is_numeric_overflow, quoted, read_field
from wardbook.model import Field
from wardbook.operators.clean import with_columns_once


def _percent_or_zero(column: str, total: Column) -> Column:
    return coalesce(try_divide(100 * col(column).cast("double"), total), lit(0.0))


def union_with_label(
    frames: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending a `label` column with the name of each row's source."""
    labeled_dfs = (
        df.select(lit(name).alias(label), "*") for name, df in frames.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` and `column_count` of each table."""

    def get_shape(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
        )

    return union_with_label({name: get_shape(df) for name, df in tables.items()})


def count_null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls across all columns."""
    return count("*") * len(df.columns) - sum(
        count(quoted(name)) for name in df.columns
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, null count and percentage of null cells."""

    def profile_table(df: DataFrame) -> DataFrame:
        counts_df = df.agg(
            count("*").alias("row_count"), count_null_cells(df).alias("null_count")
        )
        cell_count = col("row_count") * len(df.columns)
        return counts_df.withColumn(
            "null_pct", _percent_or_zero("null_count", cell_count)
        )

    return union_with_label({name: profile_table(df) for name, df in tables.items()})


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and null percentage for each column of each table."""

    def profile_table(df: DataFrame) -> DataFrame:
        row_count = count("*")
        null_counts = (
            (row_count - count(quoted(name))).alias(f"c{i}")
            for i, name in enumerate(df.columns)
        )
        totals_df = df.agg(row_count.alias("row_count"), *null_counts)
        nulls_by_column = map_from_arrays(
            lit(df.columns), array(*totals_df.columns[1:])
        )
        return totals_df.select(
            "row_count", explode(nulls_by_column).alias("column_name", "null_count")
        )

    return union_with_label(
        {name: profile_table(df) for name, df in tables.items()}
    ).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        _percent_or_zero("null_count", col("row_count")).alias("null_pct"),
    )


def duplicate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows and duplicates beyond the first occurrence. Nulls compare equal."""
    row_count = coalesce(F.sum("_copies"), lit(0))
    profiles = {
        name: df.groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("_copies"))
        .agg(row_count.alias("row_count"), (row_count - count("*")).alias("duplicated"))
        for name, df in tables.items()
    }
    duplicate_pct = _percent_or_zero("duplicated", col("row_count"))
    return union_with_label(profiles).withColumn("duplicate_pct", duplicate_pct)


def coercion_profile(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count null, parseable, overflowing and unparseable values when casting each string column."""
    parsed_columns, column_stats = {}, []
    for i, field in enumerate(fields):
        raw = col(field.name)
        parsed = col(f"_value{i}")
        parsed_columns[f"_value{i}"] = read_field(field)
        overflow_count = count_if(
            is_numeric_overflow(raw, parsed, field) if field.is_number else lit(False)
        )
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                (count("*") - count(raw)).alias("nulls"),
                count(parsed).alias("readable"),
                overflow_count.alias("oversize"),
                (count(raw) - count(parsed) - overflow_count).alias("unreadable"),
            )
        )
    totals_df = with_columns_once(df, parsed_columns).agg(
        array(*column_stats).alias("lines")
    )
    return totals_df.select(inline("lines"))
