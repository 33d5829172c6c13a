"""Edge-case tests for distributions, regression, time series and dashboard panels."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows, records
from wardbook.operators import statistics
from wardbook.plans import dashboard, dashboard_sql, finance, wide_table


def test_box_stats_handles_single_value_ties_and_outliers(frame):
    rows = [
        ("one", 7),
        *(("many", x) for x in (1, 2, 2, 2, 3, 4, 40)),
        ("many", None),
        (None, 1),
    ]
    stats_df = statistics.box_stats(frame("g string, v int", rows), "g", "v")
    assert_rows(
        stats_df,
        [("one", 1, 7.0, 7.0, 7.0, 7, 7, 0), ("many", 7, 2.0, 2.0, 3.5, 1, 4, 1)],
    )


@pytest.mark.parametrize(
    ("low", "high", "width"),
    [(0, 29, 1), (0, 30, 2), (1, 60, 5), (0, 120, 5), (-400, 400, 50)],
)
def test_chooses_smallest_bin_width_within_bin_limit(low, high, width):
    assert statistics.choose_bin_width(low, high, 30) == width


def test_correlation_with_a_constant_is_null(frame):
    df = frame("x double, y double", [(0.1, float(y)) for y in range(50)]).repartition(
        7
    )
    assert_rows(statistics.correlation(df, "x", "y"), [(50, None)])


def test_linear_regression_matches_numpy_and_is_null_for_degenerate_groups(frame):
    points = np.random.default_rng(1).integers(0, 50, (40, 3)) + [
        0,
        2_000_000_000,
        90_000_000,
    ]
    rows = [("general", *map(int, point)) for point in points]
    rows += [("collinear", i, 3 * i + 1, i * i) for i in range(9)]
    rows += [("flat", i, i * i, 5) for i in range(4)] + [
        ("few", i, i * i, i) for i in range(3)
    ]
    fits_df = statistics.fit_linear_regression(
        frame("g string, a int, b int, t int", rows), "g", "t", "a", "b"
    )

    centred = points - points.mean(axis=0)
    slopes, (residual,), *_ = np.linalg.lstsq(centred[:, :2], centred[:, 2], rcond=None)
    intercept = points[:, 2].mean() - points[:, :2].mean(axis=0) @ slopes
    expected = [
        ("general", 40, intercept, *slopes, 1 - residual / (centred[:, 2] ** 2).sum()),
        ("collinear", 9, None, None, None, None),
        ("flat", 4, 5.0, 0.0, 0.0, None),
        ("few", 3, None, None, None, None),
    ]
    assert_rows(fits_df, expected)


def test_monthly_resample_fills_gaps_and_percent_of_zero_total_is_null(frame):
    df = frame(
        "day date, x int", [(date(2024, 1, 31), 0), (date(2024, 3, 1), None), (None, 9)]
    )
    monthly_df = statistics.resample_monthly_sum(df, "day", "x")
    month_ends = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]
    assert_rows(
        statistics.with_percent_of_total(monthly_df, "x"),
        [(end, 0, None) for end in month_ends],
    )


def test_finance_panels_handle_unfiltered_filtered_and_empty_selections(frame):
    payments_df = frame(
        "payment_status string, method string, amount decimal(10,2)",
        [("completed", "online", Decimal(3)), (None, "cash", None)],
    )
    assert_rows(
        dashboard.finance_kpis(payments_df), [(Decimal("3.00"), 3.0, 50.0, "cash")]
    )
    assert_rows(
        dashboard.finance_kpis(payments_df, {"method": "cash"}),
        [(Decimal("0.00"), None, 0.0, "cash")],
    )
    assert_rows(
        dashboard.finance_kpis(payments_df, {"method": "it's absent"}), [(None,) * 4]
    )
    expected = [("cash", 1.0, 50.0), ("online", 1.0, 50.0)]
    assert_rows(
        dashboard.payment_method_distribution(payments_df), expected, ordered=True
    )


def test_dashboard_tabs_reuse_persisted_typed_table(spark, messy, tmp_path):
    assert dashboard.publish_dashboard(spark, messy, str(tmp_path)).count() == 7
    published_df = spark.read.parquet(str(tmp_path / "overview_kpis.parquet"))
    assert_matches_sql(published_df, dashboard_sql.OVERVIEW_KPIS, messy)
    charts_df = dashboard.dashboard_finance_charts(spark, str(tmp_path))
    assert_matches_sql(charts_df, dashboard_sql.FINANCE_CHARTS, messy)
    with pytest.raises(FileNotFoundError, match="dashboard_lines"):
        wide_table.dashboard_typed_table(spark, str(tmp_path / "absent"))


def test_dashboard_revenue_from_wide_csv_matches_payment_summary(
    spark, small, tmp_path
):
    wide_table.build_wide_table(spark, small, str(tmp_path / "wide.csv"))
    (kpis,) = records(
        dashboard.finance_kpis(
            wide_table.read_wide_table(spark, str(tmp_path / "wide.csv"))
        )
    )
    assert (
        kpis["total_revenue"]
        == finance.payment_summary(spark, small).first().total_revenue
    )
