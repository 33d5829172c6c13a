"""Validate sketches against exact results, and forecasts and models against held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests import messy_data
from tests.compare import assert_rows, records, run_sql, table_to_tuples
from wardbook.plans import (
    finance_sql,
    forecasts,
    hospital_sql,
    operations_sql,
    predictions,
    sketches,
)
from wardbook.sources.tables import Folder


@pytest.fixture(params=["messy", "large"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def make_source_tables(spark, table: str, rows: list[dict]) -> dict:
    numbered_rows = [
        {"row_seq": i, "batch_no": 1, f"{table[:-1]}_id": i, **row}
        for i, row in enumerate(rows)
    ]
    return {
        table: spark.createDataFrame(messy_data.build_arrow_table(table, numbered_rows))
    }


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([float(row[name]) for row in rows])


def test_approx_distinct_patients_is_within_five_percent(spark, folder, tmp_path):
    exact_sql = f"""
        SELECT period, count(*), count(DISTINCT patient_id)
        FROM {hospital_sql.DATED_VISITS},
             unnest([strftime(visit_date, '%Y-%m'), strftime(visit_date, '%Y'), 'all']) p(period)
        WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
    estimates = sorted(
        sketches.approx_distinct_patients(
            spark, folder, str(tmp_path / "kept")
        ).collect()
    )
    for estimate, (period, row_count, patient_count) in zip(
        estimates, table_to_tuples(run_sql(exact_sql, folder)), strict=True
    ):
        assert estimate[:2] == (period, row_count)
        assert abs(estimate.patients - patient_count) <= max(2, 0.05 * patient_count)
    sketches_df = spark.read.parquet(str(tmp_path / "kept"))
    assert (
        sorted(sketches.estimate_patients_per_period(sketches_df).collect())
        == estimates
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact_sql = f"SELECT method, list(amount ORDER BY amount) FROM {hospital_sql.PAYMENTS} GROUP BY 1"
    amounts_by_method = dict(table_to_tuples(run_sql(exact_sql, folder)))
    for row in records(sketches.approx_payment_quantiles(spark, folder)):
        amounts = amounts_by_method.pop(row["method"])
        assert (row["payments"], row["min_amount"], row["max_amount"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in {
            "q1": 0.25,
            "median": 0.5,
            "q3": 0.75,
            "p99": 0.99,
        }.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.001 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
    assert not amounts_by_method


def test_approx_frequent_patients_meets_support_and_error_bounds(spark, folder):
    exact_sql = "SELECT patient_id, count(*) FROM payments WHERE patient_id IS NOT NULL GROUP BY 1"
    counts = dict(table_to_tuples(run_sql(exact_sql, folder)))
    estimates = dict(sketches.approx_frequent_patients(spark, folder).collect())
    total = sum(counts.values())
    assert {
        patient for patient, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for patient, estimate in estimates.items():
        assert counts[patient] >= 0.001 * total >= abs(estimate - counts[patient])


def test_visit_forecast_beats_the_recent_mean(spark, large):
    history = run_sql(operations_sql.DAILY_VISITS_FILLED, large).to_pylist()
    rows = records(forecasts.forecast_daily_visits(spark, large).orderBy("visit_date"))
    assert [row["visit_date"] for row in rows] == [
        history[-28]["visit_date"] + timedelta(i) for i in range(56)
    ]
    assert [(row["phase"], row["actual"]) for row in rows[28:]] == [
        ("future", None)
    ] * 28
    actual = column(history[-28:], "count")
    assert list(column(rows[:28], "actual")) == list(actual)
    baseline_mae = np.abs(actual - column(history[-56:-28], "count").mean()).mean()
    assert np.abs(actual - column(rows[:28], "forecast")).mean() <= 0.75 * baseline_mae


def test_revenue_forecast_beats_the_overall_mean(spark, large):
    history = column(
        run_sql(finance_sql.MONTHLY_REVENUE_FILLED, large).to_pylist(), "amount"
    )
    rows = records(forecasts.forecast_monthly_revenue(spark, large).orderBy("month"))
    assert [row["phase"] for row in rows] == ["backtest"] * 6 + ["future"] * 6
    assert list(column(rows[:6], "actual")) == list(history[-6:])
    baseline_mae = np.abs(history[-6:] - history[:-6].mean()).mean()
    assert (
        np.abs(history[-6:] - column(rows[:6], "forecast")).mean() <= 0.9 * baseline_mae
    )


def test_visit_backtest_has_no_leakage_and_requires_eight_weeks(spark):
    def run_forecast(day_offsets):
        visits = [
            {"patient_id": 1, "visit_date": str(date(2023, 1, 1) + timedelta(d))}
            for d in day_offsets
        ]
        return forecasts.forecast_daily_visits(
            spark, make_source_tables(spark, "visits", visits)
        )

    backtest_df = run_forecast([*range(28), *[55] * 50]).filter("phase = 'backtest'")
    assert_rows(backtest_df.select("forecast"), [(1.0,)] * 28)
    assert run_forecast([0, 54]).isEmpty() and run_forecast([]).isEmpty()


def test_revenue_backtest_has_no_leakage_and_requires_one_year(spark):
    def run_forecast(amounts_by_month):
        valid_fields = {"patient_id": 1, "method": "cash", "payment_status": "failed"}
        payments = [
            valid_fields | {"payment_date": f"2023-{m:02}-28", "amount": a}
            for m, a in amounts_by_month.items()
        ]
        return forecasts.forecast_monthly_revenue(
            spark, make_source_tables(spark, "payments", payments)
        )

    rows = records(
        run_forecast(dict.fromkeys(range(1, 7), "10") | {12: "900"}).orderBy("month")
    )
    assert [row["forecast"] for row in rows[:6]] == [10.0] * 6
    assert [row["month"] for row in rows[6:]] == [
        f"2024-0{month}" for month in range(1, 7)
    ]
    assert all(row["forecast"] >= 0 for row in rows)
    assert run_forecast({1: "10", 11: "10"}).isEmpty()


def test_failure_model_meets_auc_and_log_loss_targets_on_holdout(spark, large):
    rows = records(predictions.predict_payment_failure(spark, large))
    failed = column(rows, "failed") == 1
    probability = column(rows, "probability")
    base_rate_sql = f"""
        SELECT avg((payment_status = 'failed')::INT)
        FROM {hospital_sql.PAYMENTS} WHERE batch_no = 1"""
    ((base_rate,),) = table_to_tuples(run_sql(base_rate_sql, large))

    def log_loss(p):
        return -np.log(np.where(failed, p, 1 - p)).mean()

    concordant_counts = np.searchsorted(
        np.sort(probability[~failed]), probability[failed]
    )
    assert concordant_counts.mean() / (~failed).sum() >= 0.70
    assert log_loss(probability) <= 0.95 * log_loss(base_rate)


def test_saved_failure_model_scores_without_training_data(spark, messy, tmp_path):
    model_path = str(tmp_path / "model")
    payments_df = Folder(spark, messy)["payments"]
    completed_df = payments_df.withColumn("payment_status", lit("completed"))
    initial_scores = predictions.predict_payment_failure(
        spark, {"payments": completed_df}, model_path
    ).collect()
    assert initial_scores and all(0 < row.probability < 1 for row in initial_scores)
    holdout_source = {
        "payments": completed_df.join(
            spark.createDataFrame(initial_scores), "payment_id", "left_semi"
        )
    }
    assert_rows(
        predictions.predict_payment_failure(spark, holdout_source, model_path),
        [tuple(row) for row in initial_scores],
    )


def test_cost_estimates_beat_the_training_mean(spark, large):
    rows = records(
        predictions.estimate_prescription_costs(spark, large).filter(
            "known_cost IS NOT NULL"
        )
    )
    training_sql = (
        f"{hospital_sql.RECORDS} WHERE batch_no = 1 AND prescription_cost >= 0"
    )
    ((mean,),) = table_to_tuples(
        run_sql(f"SELECT avg(prescription_cost) FROM {training_sql}", large)
    )
    known_costs = column(rows, "known_cost")
    baseline_mae = np.abs(known_costs - mean).mean()
    assert (
        np.abs(known_costs - column(rows, "estimated_cost")).mean()
        <= 0.75 * baseline_mae
    )


def test_estimates_cost_for_every_holdout_record_without_leakage(spark, messy):
    def estimate_costs(rows):
        estimates_df = predictions.estimate_prescription_costs(
            spark, {"medical_records": rows}
        )
        return dict(estimates_df.select("record_id", "estimated_cost").collect())

    records_df = Folder(spark, messy)["medical_records"]
    holdout = run_sql(
        f"SELECT record_id FROM {hospital_sql.RECORDS} WHERE batch_no > 1", messy
    )
    estimates = estimate_costs(records_df)
    assert (
        estimates.keys() == set(holdout["record_id"].to_pylist())
        and min(estimates.values()) > 0
    )
    altered_costs = expr("IF(batch_no = 1, prescription_cost, '1')")
    assert (
        estimate_costs(records_df.withColumn("prescription_cost", altered_costs))
        == estimates
    )
    assert set(estimate_costs(records_df.filter("batch_no > 1")).values()) == {0.0}
