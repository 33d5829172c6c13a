"""Payment streaming jobs: ingestion, finance KPIs and appointment settlement.

Each job has a builder function that returns a `StreamingJob` reading from an inbox. The matching
`stream_` function replays a stored source through that job to backfill a new `target`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wardbook.functions.values import month_key
from wardbook.model import (
    APPOINTMENTS,
    BATCH_NO,
    MONEY_TOTAL_TYPE,
    PAYMENTS,
    ROW_SEQ,
    TIMESTAMP_TYPE,
)
from wardbook.operators.constraints import (
    RAW_VALUES,
    VIOLATIONS,
    with_raw_values,
    with_violations,
)
from wardbook.operators.keys import distinct_keys, nullify_orphans
from wardbook.plans.hospital import (
    REQUIRED_COLUMNS,
    encode_categories,
    decode_categories,
    filter_valid_events,
)
from wardbook.sources.commits import AppendTable, MergeTable
from wardbook.sources.scratch import new_scratch_path
from wardbook.sources.tables import Source, open_source
from wardbook.streaming.runtime import (
    DEFAULT_INCREMENTS,
    StreamingJob,
    read_inbox_stream,
    deduplicate_stream,
    foreach_micro_batch,
)

_INGESTED_COLUMNS = (
    "patient_id",
    "department_id",
    "method",
    "amount",
    "payment_date",
    "payment_status",
    "transaction_id",
)


def payment_ingest(
    spark: SparkSession, inbox: str, target: str, departments: DataFrame
) -> StreamingJob:
    """Build a job that appends valid, deduplicated payments to a typed table.

    Unknown department IDs are set to null. Invalid rows are quarantined in `target/invalid` with
    their raw values and constraint violations.
    """
    columns_ddl = ", ".join(
        f"{name} {PAYMENTS[name].type}" for name in _INGESTED_COLUMNS
    )
    payments_table = AppendTable(
        spark,
        f"{target}/payments",
        f"payment_id bigint, {ROW_SEQ} bigint, {columns_ddl}",
    )
    department_keys = distinct_keys(departments, "department_id")

    def append_batch(batch_id: int, batch_df: DataFrame) -> None:
        cleaned_df = nullify_orphans(batch_df, "department_id", department_keys)
        payments_table.append(batch_id, cleaned_df.select(batch_df.columns))

    raw_df = read_inbox_stream(spark, inbox, PAYMENTS)
    valid_df = filter_valid_events(raw_df, PAYMENTS, *_INGESTED_COLUMNS).drop(BATCH_NO)
    required_columns = [PAYMENTS[name] for name in REQUIRED_COLUMNS[PAYMENTS.name]]
    invalid_df = (
        with_violations(with_raw_values(raw_df, PAYMENTS), required_columns)
        .filter(col(VIOLATIONS) != "")
        .select(ROW_SEQ, BATCH_NO, VIOLATIONS, f"{RAW_VALUES}.*")
    )
    writers = [
        foreach_micro_batch(
            deduplicate_stream(valid_df, PAYMENTS.key),
            f"{target}/progress/payments",
            append_batch,
        ),
        invalid_df.writeStream.format("parquet").options(
            path=f"{target}/invalid", checkpointLocation=f"{target}/progress/invalid"
        ),
    ]
    return StreamingJob(spark, inbox, [PAYMENTS], writers, payments_table.read)


def finance_kpis(spark: SparkSession, inbox: str, target: str) -> StreamingJob:
    """Build a job that tracks payment count, revenue, mean amount and completion rate by month and method."""
    totals_table = MergeTable(
        spark,
        f"{target}/totals",
        f"month string, method string, payments bigint, revenue {MONEY_TOTAL_TYPE}, completed bigint",
        keys=["month", "method"],
        combine={
            "payments": F.sum("payments"),
            "revenue": F.sum("revenue").cast(MONEY_TOTAL_TYPE),
            "completed": F.sum("completed"),
        },
    )

    def read_result() -> DataFrame:
        return (
            totals_table.read()
            .withColumn(
                "avg_transaction", col("revenue").cast("double") / col("payments")
            )
            .withColumn("completed_pct", 100 * col("completed") / col("payments"))
            .drop("completed")
        )

    valid_df = filter_valid_events(read_inbox_stream(spark, inbox, PAYMENTS), PAYMENTS)
    deduplicated_df = deduplicate_stream(
        encode_categories(valid_df, PAYMENTS), PAYMENTS.key
    )
    updates_df = decode_categories(deduplicated_df, PAYMENTS).select(
        month_key(col("payment_date")).alias("month"),
        "method",
        lit(1).alias("payments"),
        col("amount").alias("revenue"),
        (col("payment_status") == "completed").cast("int").alias("completed"),
    )
    writer = foreach_micro_batch(updates_df, f"{target}/progress", totals_table.merge)
    return StreamingJob(spark, inbox, [PAYMENTS], [writer], read_result)


def appointment_settlement(
    spark: SparkSession, inbox: str, target: str
) -> StreamingJob:
    """Build a job that totals completed payments per appointment, regardless of arrival order.

    Both streams are upserted into one row per appointment ID. Payments that arrive before their
    appointment are aggregated in that row, so no stream-stream join has to buffer individual rows.
    """
    settlement_table = MergeTable(
        spark,
        f"{target}/appointments",
        f"appointment_id bigint, appointment_date {TIMESTAMP_TYPE}, payments bigint, paid {MONEY_TOTAL_TYPE},"
        f" first_paid_at {TIMESTAMP_TYPE}",
        keys=APPOINTMENTS.key,
        combine={
            "appointment_date": F.min("appointment_date"),
            "payments": F.sum("payments"),
            "paid": coalesce(F.sum("paid"), lit(0)).cast(MONEY_TOTAL_TYPE),
            "first_paid_at": F.min("first_paid_at"),
        },
    )
    appointments_df = filter_valid_events(
        read_inbox_stream(spark, inbox, APPOINTMENTS), APPOINTMENTS
    ).select(
        ROW_SEQ,
        lit(False).alias("is_payment"),
        col("appointment_id").alias("id"),
        "appointment_id",
        col("appointment_date").alias("at"),
    )
    is_completed = col("payment_status") == "completed"
    is_payment = col("is_payment")
    payments_df = filter_valid_events(
        read_inbox_stream(spark, inbox, PAYMENTS), PAYMENTS, "appointment_id"
    ).select(
        ROW_SEQ,
        lit(True).alias("is_payment"),
        col("payment_id").alias("id"),
        when(is_completed, col("appointment_id")).alias("appointment_id"),
        col("payment_date").alias("at"),
        "amount",
    )
    events_df = appointments_df.unionByName(payments_df, allowMissingColumns=True)
    updates_df = (
        deduplicate_stream(events_df, ["is_payment", "id"])
        .filter(col("appointment_id").isNotNull())
        .select(
            "appointment_id",
            when(~is_payment, col("at")).alias("appointment_date"),
            is_payment.cast("int").alias("payments"),
            col("amount").alias("paid"),
            when(is_payment, col("at")).alias("first_paid_at"),
        )
    )

    def read_result() -> DataFrame:
        return settlement_table.read().filter(col("appointment_date").isNotNull())

    writer = foreach_micro_batch(
        updates_df, f"{target}/progress", settlement_table.merge
    )
    return StreamingJob(spark, inbox, [APPOINTMENTS, PAYMENTS], [writer], read_result)


def stream_payment_ingest(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay the source's payments into a typed, deduplicated table and return it."""
    tables = open_source(spark, source)
    target_dir = target or new_scratch_path(spark, "ingest")
    job = payment_ingest(
        spark, f"{target_dir}/inbox", target_dir, tables["departments"]
    )
    return job.replay(tables, increments)


def stream_finance_kpis(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay the source's payments and return finance KPIs by month and method."""
    target_dir = target or new_scratch_path(spark, "finance")
    job = finance_kpis(spark, f"{target_dir}/inbox", target_dir)
    return job.replay(open_source(spark, source), increments)


def stream_appointment_settlement(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay the source's appointments and payments and return the total paid per appointment."""
    target_dir = target or new_scratch_path(spark, "settlement")
    job = appointment_settlement(spark, f"{target_dir}/inbox", target_dir)
    return job.replay(open_source(spark, source), increments)
