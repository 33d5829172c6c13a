"""Row numbers, running totals and lag, without sorting a whole table or group in one task.

Rows are split into range partitions of roughly equal size. Window functions run within each range,
and only one summary row per range is combined across ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from wardbook.functions.values import numeric_array_literal
from wardbook.operators.joins import bounded_sample, piece_count

_SAMPLES_PER_RANGE = 20


def range_partition_id(df: DataFrame, column: str, rows: int | None = None) -> Column:
    """Return the ID of the range partition that each value of a numeric column falls in.

    Like Spark's range partitioner, this derives its boundaries from a bounded sample. They affect
    only how the work is distributed, never the result, and can be reused for any subset of `df`.
    Pass `rows` to skip a count.
    """
    value = col(column).cast("double")
    values_df = df.filter(value.isNotNull()).select(value)
    sample = bounded_sample(
        values_df, piece_count(df.sparkSession) * _SAMPLES_PER_RANGE, rows
    )
    boundaries = sorted({x for (x,) in sorted(sample)[::_SAMPLES_PER_RANGE]}) or [0.0]

    def bisect_step(acc: Column, step: Column) -> Column:
        """Run one step of a binary search for the number of boundaries below the value."""
        boundary = get(numeric_array_literal(boundaries, "double"), acc + step - 1)
        return when(value > boundary, acc + step).otherwise(acc)

    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    return aggregate(lit(steps), lit(0), bisect_step)


def partition_offset(sizes: Mapping[int, int], partition_col: str) -> Column:
    """Return the number of rows in all preceding partitions, given each partition's size."""
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return get(numeric_array_literal(offsets, "bigint"), col(partition_col))


def number_rows(df: DataFrame, order: str, name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by a unique numeric column."""
    ranged_df = df.withColumn("_range", range_partition_id(df, order))
    range_sizes = dict(ranged_df.groupBy("_range").count().collect())
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(order))
    return ranged_df.withColumn(
        name, partition_offset(range_sizes, "_range") + local_row_number
    ).drop("_range")


def with_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    weights: Mapping[str, Column],
    ranges: Column | None = None,
    wholes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a column per weight with its exclusive prefix sum within each group.

    `order` must be numeric; ties within a group are ordered arbitrarily. Each range of a group is
    prefixed with an offset row holding the totals of the preceding ranges, so the data rows are
    shuffled only once. The offset row can also carry group totals: `wholes` maps each additional
    output column to the name of the weight to total.
    """
    wholes = wholes or {}
    ranges = range_partition_id(df, order) if ranges is None else ranges
    weight_cols = (
        weight.cast("bigint").alias(name) for name, weight in weights.items()
    )
    ranged_df = df.select("*", ranges.alias("_range"), *weight_cols)

    def build_prefix_sums(window: WindowSpec) -> dict[str, Column]:
        return {name: F.sum(name).over(window) - col(name) for name in weights}

    group_window = Window.partitionBy(*by)
    cross_range_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = (
        ranged_df.groupBy(*by, "_range")
        .agg(*(F.sum(name).alias(name) for name in weights))
        .withColumns(
            build_prefix_sums(cross_range_window)
            | {n: F.sum(w).over(group_window) for n, w in wholes.items()}
        )
    )
    if not wholes:
        offsets_df = offsets_df.filter(
            reduce(or_, (col(name) != 0 for name in weights))
        )
    # Offset rows have a null `order`, so they sort first.
    range_window = Window.partitionBy(*by, "_range").orderBy(order)
    range_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            build_prefix_sums(range_window)
            | {name: F.max(name).over(range_window) for name in wholes}
        )
        .filter(col(order).isNotNull())
        .drop("_range")
    )


def with_previous_row(
    df: DataFrame,
    by: Sequence[str],
    day: str,
    order: str,
    columns: Sequence[str],
    ranges: Column | None = None,
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `columns`, or null for a group's first row.

    Rows are ordered by `day` and then by the unique numeric `order`. The lag is first computed
    within each day and range. Only the first and last row of each such partition enter the
    group-wide window, so a task's share of a group is bounded by days times ranges.
    """
    values = struct(*columns)
    local_window = Window.partitionBy(*by, day, "_range").orderBy(order)
    is_interior = (
        lag(order).over(local_window).isNotNull()
        & lead(order).over(local_window).isNotNull()
    )
    lagged_df = df.withColumn(
        "_range", range_partition_id(df, order) if ranges is None else ranges
    ).select(
        "*",
        lag(values).over(local_window).alias("previous"),
        when(is_interior, col(order)).alias("_own"),
    )
    boundary_window = Window.partitionBy(*by, "_own").orderBy(day, order)
    previous = coalesce("previous", lag(values).over(boundary_window))
    return lagged_df.withColumn("previous", previous).drop("_range", "_own")
