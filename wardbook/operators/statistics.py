"""Exact distributions, regression and resampling, without collecting a group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import count
from math import floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    desc,
    explode,
    greatest,
    last_day,
    least,
    lit,
    make_dt_interval,
    make_ym_interval,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

from wardbook.functions.values import period_start
from wardbook.operators.clean import drop_missing
from wardbook.operators.joins import lookup_join
from wardbook.operators.ordering import range_partition_id, with_prefix_sums
from wardbook.sources.scratch import materialize_with_metrics

_QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.5"), "q3": Decimal("0.75")}

# Two predictors are treated as collinear if their 1 - r^2 is below this rounding error threshold.
_COLLINEARITY_TOLERANCE = 1e-14


def with_percent_of_total(
    totals_df: DataFrame, value: str, output_column: str = "pct"
) -> DataFrame:
    """Add each row's percentage of the column total, or null if the total is 0.

    The input is materialized once, because a subquery for its sum could re-execute its plan.
    """
    materialized_df, metrics = materialize_with_metrics(
        totals_df, "totals", whole=F.sum(value).cast("double")
    )
    grand_total = lit(metrics["whole"] or 0.0)
    return materialized_df.withColumn(
        output_column, try_divide(100 * col(value).cast("double"), grand_total)
    )


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Compute `count`, interpolated quartiles, whiskers within 1.5 IQR and `outliers` per group.

    Rows with a null group or value are excluded. Spark's exact `percentile` holds a group's values
    in one task, so distinct values are ranked with a distributed prefix sum instead.
    """
    x = col("x")
    n = col("n")
    count_below = col("below")
    values_df = drop_missing(df, [group, value]).select(group, col(value).alias("x"))
    counts_df = values_df.groupBy(group, "x").agg(F.count("*").alias("n"))
    counts_df, metrics = materialize_with_metrics(
        counts_df, "values", rows=F.count("*")
    )
    partition_id = range_partition_id(counts_df, "x", metrics["rows"])

    def interpolate_quantile(name: str, probability: Decimal) -> Column:
        # A value's weight falls linearly from 1 within its rank range to 0 one rank outside it.
        position = (col("size") - 1) * lit(probability)
        distance = greatest(
            count_below - position, position - (count_below + n - 1), lit(0)
        )
        return F.sum(x * greatest(1 - distance, lit(0)).cast("decimal(3,2)")).alias(
            name
        )

    ranked_df = with_prefix_sums(
        counts_df, [group], "x", {"below": n}, partition_id, wholes={"size": "below"}
    )
    quartiles_df = ranked_df.groupBy(group).agg(
        *(interpolate_quantile(*item) for item in _QUARTILES.items())
    )
    max_whisker_length = lit(Decimal("1.5")) * (col("q3") - col("q1"))
    is_inlier = x.between(
        col("q1") - max_whisker_length, col("q3") + max_whisker_length
    )
    return (
        lookup_join(counts_df, quartiles_df, group)
        .groupBy(group)
        .agg(
            F.sum(n).alias("count"),
            *(F.max(name).cast("double").alias(name) for name in _QUARTILES),
            F.min(when(is_inlier, x)).alias("whisker_low"),
            F.max(when(is_inlier, x)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(n)).alias("outliers"),
        )
    )


def choose_bin_width(low: float | Decimal, high: float | Decimal, max_bins: int) -> int:
    """Return the smallest width in 1, 2, 5, 10, 20, ... needing at most `max_bins` aligned bins."""
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2")
    widths = (step * 10**power for power in count() for step in (1, 2, 5))
    return next(w for w in widths if floor(high) // w - floor(low) // w < max_bins)


def grouped_histogram(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    max_bins: int = 30,
    width: int | Decimal | None = None,
) -> DataFrame:
    """Count rows per group and non-empty bin. Bins include `bin_start` and exclude `bin_end`.

    All groups share the same bins. If `width` is omitted, `choose_bin_width` selects it.
    """
    x = col(value)
    counts_df = drop_missing(df, [value]).select(*groups, x, lit(1).alias("_n"))
    if width is None:
        value_counts_df = counts_df.groupBy(*groups, x).agg(F.sum("_n").alias("_n"))
        counts_df, bounds = materialize_with_metrics(
            value_counts_df, "values", low=F.min(x), high=F.max(x)
        )
        width = choose_bin_width(bounds["low"] or 0, bounds["high"] or 0, max_bins)
    step = lit(width)
    return (
        counts_df.groupBy(*groups, (F.floor(x / step) * step).alias("bin_start"))
        .agg(F.sum("_n").alias("count"))
        .select(
            *groups, "bin_start", (col("bin_start") + step).alias("bin_end"), "count"
        )
    )


def correlation(df: DataFrame, x_column: str, y_column: str) -> DataFrame:
    """Return one row with the `count` of complete pairs and their Pearson `correlation`.

    The correlation is null if either column is constant, where Spark's `corr` would raise an error
    or return numerical noise.
    """
    has_variance = (F.min(x_column) < F.max(x_column)) & (
        F.min(y_column) < F.max(y_column)
    )
    pearson = try_divide(
        covar_pop(x_column, y_column), stddev_pop(x_column) * stddev_pop(y_column)
    )
    return drop_missing(df, [x_column, y_column]).agg(
        F.count("*").alias("count"),
        when(has_variance, greatest(lit(-1), least(lit(1), pearson))).alias(
            "correlation"
        ),
    )


def fit_linear_regression(
    df: DataFrame, group: str, target: str, feature1: str, feature2: str
) -> DataFrame:
    """Fit `target = intercept + slope1 * feature1 + slope2 * feature2` per group by least squares.

    Returns `count`, the three coefficients and `r2`. The coefficients and `r2` are null with fewer
    than four complete rows or no unique solution. Values are rounded to two decimal places. Their
    moments are summed and centred as integers, which avoids catastrophic cancellation and makes the
    result independent of partitioning.
    """
    variables = {"x": feature1, "z": feature2, "y": target}
    pairs = ("xx", "zz", "yy", "xz", "xy", "zy")
    n, x, z, y, xx, zz, yy, xz, xy, zy = map(col, ("n", *variables, *pairs))
    scaled_columns = (
        (col(column) * lit(Decimal(100))).cast("decimal(14,0)").alias(symbol)
        for symbol, column in variables.items()
    )
    sums_df = (
        drop_missing(df, list(variables.values()))
        .select(group, *scaled_columns)
        .groupBy(group)
        .agg(
            F.count("*").alias("n"),
            *(F.sum(symbol).alias(symbol) for symbol in variables),
            *(F.sum(col(a) * col(b)).alias(a + b) for a, b in pairs),
        )
    )

    def centre_moment(a: str, b: str) -> Column:
        exact = try_subtract(try_multiply(a + b, n), try_multiply(a, b))
        sum_ab, sum_a, sum_b = (col(name).cast("double") for name in (a + b, a, b))
        overflow_fallback = sum_ab * n - sum_a * sum_b
        return coalesce(exact.cast("double"), overflow_fallback).alias(a + b)

    determinant = xx * zz - xz * xz
    determinant = when(
        (n >= 4) & (determinant > _COLLINEARITY_TOLERANCE * xx * zz), determinant
    )
    slope1 = (xy * zz - zy * xz) / determinant
    slope2 = (zy * xx - xy * xz) / determinant
    return sums_df.select(
        group, n, *variables, *(centre_moment(a, b) for a, b in pairs)
    ).select(
        group,
        n.alias("count"),
        ((y - slope1 * x - slope2 * z) / n / 100).alias("intercept"),
        slope1.alias("slope1"),
        slope2.alias("slope2"),
        try_divide(slope1 * xy + slope2 * zy, yy).alias("r2"),
    )


def rank_by_count(
    df: DataFrame, group: str, count_column: str, output_column: str
) -> DataFrame:
    """Add each row's rank by descending `count_column` within its group, including the null group.

    Ties share a rank and leave gaps. The window runs over distinct counts only. If they sum to N,
    there are at most about sqrt(2N) of them, so the window stays small even for a very large group.
    """
    keyed_df = df.withColumn(
        "_level", struct(col(group).alias("g"), col(count_column).alias("t"))
    )
    rank_window = Window.partitionBy("_level.g").orderBy(desc("_level.t"))
    count_above = F.sum("count").over(rank_window) - col("count")
    ranks_df = (
        keyed_df.groupBy("_level")
        .count()
        .select("_level", (count_above + 1).cast("int").alias(output_column))
    )
    return lookup_join(keyed_df, ranks_df, "_level").drop("_level")


def _resample(
    df: DataFrame, time_column: str, grain: str, measure: Column
) -> DataFrame:
    """Return `period` and `value` for every period from first to last, filling gaps with 0.

    Rows are aggregated first, so later steps are bounded by the number of periods.
    """
    period = period_start(col(time_column), grain).alias("period")
    series_df = (
        df.filter(col(time_column).isNotNull())
        .groupBy(period)
        .agg(measure.alias("value"))
    )
    # Take the bounds from whole rows so that both uses of the series share one computation.
    point = struct("period", "value")
    bounds_df = series_df.agg(F.min(point).alias("first"), F.max(point).alias("last"))
    step = (
        make_ym_interval(months=lit(1))
        if grain == "month"
        else make_dt_interval(lit(1))
    )
    calendar_df = bounds_df.select(
        explode(sequence("first.period", "last.period", step)).alias("period"),
        lit(0).alias("value"),
    )
    return (
        series_df.unionByName(calendar_df)
        .groupBy("period")
        .agg(F.sum("value").alias("value"))
    )


def resample_monthly_sum(df: DataFrame, time_column: str, value: str) -> DataFrame:
    """Sum `value` per `month_end`, excluding rows with a null timestamp."""
    series_df = _resample(df, time_column, "month", F.sum(value))
    return series_df.select(
        last_day("period").alias("month_end"), col("value").alias(value)
    )


def resample_daily_count(df: DataFrame, time_column: str) -> DataFrame:
    """Return the row `count` per day, with the day in `time_column`."""
    series_df = _resample(df, time_column, "day", F.count("*"))
    return series_df.select(
        col("period").alias(time_column), col("value").alias("count")
    )
