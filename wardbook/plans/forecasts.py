"""Visit and revenue forecasts with backtests.

Each model is fitted twice. The `backtest` phase holds out the end of the series and forecasts it
alongside the `actual` values. The `future` phase has no holdout. A row's `age` is the number of
periods by which it precedes the last training period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    create_map,
    date_add,
    datediff,
    explode,
    last_day,
    lit,
    median,
    months_between,
    nullif,
    sequence,
    try_divide,
    when,
)

from wardbook.functions.values import month_key
from wardbook.model import MONEY_TOTAL_TYPE
from wardbook.operators.statistics import resample_daily_count
from wardbook.plans.finance import build_revenue_series
from wardbook.plans.hospital import HospitalViews
from wardbook.sources.frames import create_empty_df
from wardbook.sources.scratch import materialize_with_metrics
from wardbook.sources.tables import Source

HORIZON_DAYS = 28
HORIZON_MONTHS = 6

# A 52-week lag keeps weekdays aligned year over year.
_SEASONAL_LAG_DAYS = 364

# Added to the seasonal factor's numerator and denominator to dampen the effect of small counts.
_DAMPING_VISITS = 200


def _materialize_series(
    series: DataFrame, period_col: str
) -> tuple[DataFrame, int, Column]:
    """Materialize the series and return it with its row count and last period."""
    df, metrics = materialize_with_metrics(
        series, "series", size=F.count("*"), last=F.max(period_col)
    )
    return df, metrics["size"], lit(metrics["last"])


def _explode_forecast_phases(horizon: int) -> Column:
    """Generate one row per `phase`, with the number of trailing holdout periods as `hidden`."""
    holdout_by_phase = create_map(lit("backtest"), lit(horizon), lit("future"), lit(0))
    return explode(holdout_by_phase).alias("phase", "hidden")


def forecast_daily_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast daily visits for the next four weeks.

    Each forecast is the daily average of the last four weeks, multiplied by a day-of-week factor
    estimated over the last year and a seasonal factor from the change across the same weeks a year
    earlier. Returns an empty DataFrame if there are fewer than eight weeks of data.
    """
    visits = resample_daily_count(HospitalViews(spark, source).visits(), "visit_date")
    series, num_days, last_date = _materialize_series(visits, "visit_date")
    if num_days < 2 * HORIZON_DAYS:
        return create_empty_df(
            spark, "visit_date date, phase string, actual bigint, forecast double"
        )
    age = col("age")
    count = col("count")
    holdout = col("hidden")

    def sum_lagged_visits(min_age: int) -> Column:
        return F.sum(
            when(age.between(min_age, min_age + HORIZON_DAYS - 1), count).otherwise(0)
        )

    weekday_stats = (
        series.select("*", _explode_forecast_phases(HORIZON_DAYS))
        .withColumn("age", datediff(last_date, "visit_date") - holdout)
        .filter(age.between(0, _SEASONAL_LAG_DAYS + HORIZON_DAYS - 1))
        .groupBy("phase", "hidden", (7 - age % 7).alias("first_ahead"))
        .agg(
            avg(when(age < _SEASONAL_LAG_DAYS, count)).alias("typical"),
            sum_lagged_visits(0).alias("recent"),
            sum_lagged_visits(_SEASONAL_LAG_DAYS).alias("recent_last_year"),
            sum_lagged_visits(_SEASONAL_LAG_DAYS - HORIZON_DAYS).alias(
                "coming_last_year"
            ),
            F.max(when(count > 0, age).otherwise(0)).alias("oldest"),
        )
    )
    phase_window = Window.partitionBy("phase")
    level = F.sum("recent").over(phase_window) / HORIZON_DAYS
    weekday_factor = coalesce(
        try_divide("typical", avg("typical").over(phase_window)), lit(0)
    )
    numerator = F.sum("coming_last_year").over(phase_window) + _DAMPING_VISITS
    denominator = F.sum("recent_last_year").over(phase_window) + _DAMPING_VISITS
    has_last_year = (
        F.max("oldest").over(phase_window) >= _SEASONAL_LAG_DAYS + HORIZON_DAYS - 7
    )
    seasonal_factor = when(has_last_year, numerator / denominator).otherwise(1)
    return (
        weekday_stats.withColumn(
            "forecast", F.round(level * weekday_factor * seasonal_factor, 6)
        )
        .withColumn(
            "ahead", explode(sequence("first_ahead", lit(HORIZON_DAYS), lit(7)))
        )
        .withColumn("visit_date", date_add(last_date, col("ahead") - holdout))
        .join(series, "visit_date", "left")
        .select("visit_date", "phase", count.alias("actual"), "forecast")
    )


def forecast_monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast monthly revenue for the next six months.

    Each forecast is the same month's revenue a year earlier, multiplied by the median year-over-year
    growth factor of the last six months. The median is robust to an empty or doubled month. If the
    prior-year value is missing or zero, the forecast falls back to the median of the last three
    months. Returns an empty DataFrame if there are fewer than twelve months of data.
    """
    series, num_months, last_date = _materialize_series(
        build_revenue_series(HospitalViews(spark, source)), "month_end"
    )
    if num_months < 2 * HORIZON_MONTHS:
        schema = (
            f"month string, phase string, actual {MONEY_TOTAL_TYPE}, forecast double"
        )
        return create_empty_df(spark, schema)
    age = col("age")
    months_ahead = col("ahead")
    holdout = col("hidden")
    amount = col("amount").cast("double")
    # The backtest needs a row for each of its last 12 training months, even before the series starts.
    calendar = spark.range(12 + HORIZON_MONTHS, numPartitions=1).select(
        last_day(add_months(last_date, -col("id"))).alias("month_end")
    )
    history = (
        series.unionByName(calendar, allowMissingColumns=True)
        .select("*", _explode_forecast_phases(HORIZON_MONTHS))
        .withColumn("age", months_between(last_date, "month_end").cast("int") - holdout)
        .filter(age.between(0, 12 + HORIZON_MONTHS - 1))
        .groupBy("phase", "hidden", (12 - age % 12).alias("ahead"))
        .agg(
            F.max(when(age < 12, amount)).alias("latest"),
            F.max(when(age >= 12, amount)).alias("year_before"),
        )
    )
    phase_window = Window.partitionBy("phase")
    last_year_amount = nullif("latest", lit(0))
    growth_factor = coalesce(
        median(try_divide(last_year_amount, "year_before")).over(phase_window), lit(1)
    )
    level = median(when(months_ahead > 9, col("latest"))).over(phase_window)
    return (
        history.withColumn(
            "forecast", coalesce(last_year_amount * growth_factor, level)
        )
        .filter(months_ahead <= HORIZON_MONTHS)
        .withColumn(
            "month_end", last_day(add_months(last_date, months_ahead - holdout))
        )
        .join(series, "month_end", "left")
        .withColumn("month", month_key(col("month_end")))
        .select("month", "phase", col("amount").alias("actual"), "forecast")
    )
