"""Test that streams and incremental tables give the same result after restarts, crashes and reruns."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import messy_data
from tests.compare import assert_matches_sql, assert_rows, records, run_sql
from wardbook.plans import hospital_sql, incremental, incremental_sql
from wardbook.sources.commits import CommitLog
from wardbook.sources.tables import Folder
from wardbook.streaming import payments_sql, wards_sql
from wardbook.streaming.payments import stream_finance_kpis
from wardbook.streaming.service import follow


def write_source_batch(input_dir, table: str, rows: list[dict]) -> None:
    folder = input_dir / table
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        messy_data.build_arrow_table(table, rows),
        folder / f"{rows[0]['row_seq']}.parquet",
    )


def inject_commit_failure(monkeypatch, table: str, after_commit: bool) -> None:
    """Make the next commit to the table fail, just before or just after it is published."""
    original_publish = CommitLog.publish

    def failing_publish(log: CommitLog, commit: dict) -> None:
        is_target = log.path.endswith(table)
        if after_commit or not is_target:
            original_publish(log, commit)
        if is_target:
            monkeypatch.undo()
            raise OSError("made-up crash")

    monkeypatch.setattr(CommitLog, "publish", failing_publish)


def test_daily_visits_recover_from_crash_between_table_commits(
    spark, messy, tmp_path, monkeypatch
):
    def run():
        return follow(
            spark,
            "daily_visits",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            once=True,
        )

    visits = messy_data.read(messy)["visits"]
    write_source_batch(tmp_path / "in", "visits", visits[:120])
    inject_commit_failure(monkeypatch, "days", after_commit=False)
    with pytest.raises(StreamingQueryException):
        run()
    write_source_batch(tmp_path / "in", "visits", visits[120:])
    assert_matches_sql(run(), wards_sql.DAILY_VISITS, messy)


def test_ingest_does_not_duplicate_replayed_micro_batch(
    spark, messy, tmp_path, monkeypatch
):
    def run():
        return follow(
            spark,
            "payment_ingest",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            messy,
            True,
        )

    payments = messy_data.read(messy)["payments"]
    write_source_batch(tmp_path / "in", "payments", payments[:250])
    inject_commit_failure(monkeypatch, "payments", after_commit=True)
    with pytest.raises(StreamingQueryException):
        run()
    write_source_batch(tmp_path / "in", "payments", payments[250:])
    assert_matches_sql(run(), payments_sql.INGESTED_PAYMENTS, messy)

    valid_row_seqs = run_sql(f"FROM {hospital_sql.VALID_PAYMENTS}", messy)[
        "row_seq"
    ].to_pylist()
    invalid_rows = records(
        spark.read.parquet(str(tmp_path / "out/invalid")).orderBy("row_seq")
    )
    assert all(row.pop("faults") for row in invalid_rows)
    assert invalid_rows == [
        row for row in payments if row["row_seq"] not in valid_row_seqs
    ]


def test_payments_join_appointments_that_arrive_after_restart(spark, messy, tmp_path):
    def run():
        folders = str(tmp_path / "in"), str(tmp_path / "out")
        return follow(spark, "appointment_settlement", *folders, once=True)

    source = messy_data.read(messy)
    write_source_batch(tmp_path / "in", "payments", source["payments"])
    assert run().isEmpty()
    write_source_batch(tmp_path / "in", "appointments", source["appointments"])
    assert_matches_sql(run(), payments_sql.APPOINTMENT_SETTLEMENT, messy)


def test_revenue_refresh_recovers_from_crash_between_table_commits(
    spark, messy, tmp_path, monkeypatch
):
    first_batch = {"payments": Folder(spark, messy)["payments"].filter("batch_no = 1")}
    incremental.refresh_monthly_revenue(spark, first_batch, str(tmp_path))
    inject_commit_failure(monkeypatch, "months", after_commit=False)
    with pytest.raises(OSError, match="made-up crash"):
        incremental.refresh_monthly_revenue(spark, messy, str(tmp_path))
    for _ in range(2):
        result = incremental.refresh_monthly_revenue(spark, messy, str(tmp_path))
        assert_matches_sql(result, incremental_sql.MONTHLY_REVENUE_BY_BATCH, messy)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (incremental.refresh_monthly_revenue, incremental_sql.MONTHLY_REVENUE_BY_BATCH),
        (incremental.upsert_payment_corrections, incremental_sql.CORRECTED_PAYMENTS),
    ],
    ids=["revenue", "corrections"],
)
def test_incremental_result_matches_full_recompute_after_batches_grow(
    spark, messy, tmp_path, job, statement
):
    partial_source = {
        "payments": Folder(spark, messy)["payments"].filter("hash(row_seq) % 2 = 0")
    }
    job(spark, partial_source, str(tmp_path))
    assert_matches_sql(job(spark, messy, str(tmp_path)), statement, messy)


def test_overwritten_file_is_processed_as_later_batch(spark, tmp_path):
    header = "payment_id,patient_id,method,amount,payment_date,payment_status"
    for payments in ([(1, 10), (2, 20)], [(2, 25), (3, 40)]):
        lines = [
            f"{payment_id},1,cash,{amount},2023-01-01,pending"
            for payment_id, amount in payments
        ]
        (tmp_path / "payments.csv").write_text("\n".join([header, *lines]))
        incremental.refresh_monthly_revenue(spark, str(tmp_path), f"{tmp_path}/revenue")
        merged = incremental.upsert_payment_corrections(
            spark, str(tmp_path), f"{tmp_path}/merged"
        )
    totals = incremental.get_monthly_totals_table(spark, f"{tmp_path}/revenue").read()
    assert_rows(totals, [("2023-01", 3, 70)])
    expected = [(1, 10, 1), (2, 25, 2), (3, 40, 1)]
    assert_rows(merged.select("payment_id", "amount", "versions"), expected)


def test_stream_processes_thirty_day_old_file(spark, tmp_path):
    for visit_id, age_seconds in ((1, 0), (2, 30 * 24 * 3600)):
        visit = {
            "row_seq": visit_id,
            "visit_id": visit_id,
            "patient_id": 1,
            "visit_date": "2023-01-01",
        }
        write_source_batch(tmp_path / "in", "visits", [visit])
        os.utime(
            tmp_path / f"in/visits/{visit_id}.parquet", (time.time() - age_seconds,) * 2
        )
        daily_visits = follow(
            spark, "daily_visits", f"{tmp_path}/in", f"{tmp_path}/out", once=True
        )
    assert daily_visits.first().visits == 2


def test_corrections_upsert_is_idempotent(spark, messy, tmp_path, monkeypatch):
    target = str(tmp_path / "payments")
    inject_commit_failure(monkeypatch, "payments", after_commit=True)
    with pytest.raises(OSError, match="made-up crash"):
        incremental.upsert_payment_corrections(spark, messy, target)
    for _ in range(2):
        result = incremental.upsert_payment_corrections(spark, messy, target)
        assert_matches_sql(result, incremental_sql.CORRECTED_PAYMENTS, messy)


def test_interrupted_replay_resumes_with_remaining_micro_batches(
    spark, messy, tmp_path, monkeypatch
):
    inject_commit_failure(monkeypatch, "totals", after_commit=True)
    with pytest.raises(StreamingQueryException):
        stream_finance_kpis(spark, messy, str(tmp_path), increments=2)
    result = stream_finance_kpis(spark, messy, str(tmp_path), increments=2)
    assert_matches_sql(result, payments_sql.FINANCE_KPIS, messy)
