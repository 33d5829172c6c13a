"""Tables that are updated incrementally, one delivered file at a time.

Both jobs append each new or changed batch to a ledger of valid payments, then merge only the ledger
versions that have not been merged yet. Reruns and restarts are therefore idempotent.

If a batch has only gained rows since its last delivery, the new rows are added in their source
positions. If any row was deleted, updated or moved, the file counts as replaced and starts a new
`era`: all of its rows sort after all stored rows, even if an older delivery had identical ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, min_by, struct

from wardbook.functions.values import month_key
from wardbook.model import BATCH_NO, MONEY_TOTAL_TYPE, PAYMENTS, ROW_SEQ
from wardbook.operators.dedup import dedup_keep_first
from wardbook.plans.hospital import REQUIRED_COLUMNS, filter_valid_events
from wardbook.sources.commits import AppendTable, MergeTable
from wardbook.sources.scratch import new_scratch_path
from wardbook.sources.tables import (
    Source,
    get_batch_fingerprints,
    open_source,
    read_batches,
)

_VALUE_COLUMNS = REQUIRED_COLUMNS[PAYMENTS.name]
_VALUE_SCHEMA = ", ".join(f"{name} {PAYMENTS[name].type}" for name in _VALUE_COLUMNS)

# The columns that order rows across the entire ledger, and their struct type.
_POSITION_COLUMNS = ("era", ROW_SEQ)
_POSITION_TYPE = f"struct<era: int, {ROW_SEQ}: bigint>"

_MONTHLY_TOTALS_SCHEMA = (
    f"month string, payment_count bigint, monthly_revenue {MONEY_TOTAL_TYPE}"
)


def _update_ledger(spark: SparkSession, source: Source, folder: str) -> AppendTable:
    """Appends a version per new or changed batch to the ledger under `folder` and returns it."""
    tables = open_source(spark, source)
    schema = f"{BATCH_NO} int, {ROW_SEQ} bigint, {_VALUE_SCHEMA}"
    ledger = AppendTable(spark, f"{folder}/ledger", f"{schema}, era int")
    for batch_no, fingerprint in get_batch_fingerprints(tables, PAYMENTS).items():
        commits = ledger.notes()
        era = max((metadata["era"] for metadata in commits.values()), default=0)
        prior_versions = [
            version
            for version, metadata in commits.items()
            if metadata[BATCH_NO] == batch_no
        ]
        if prior_versions and commits[prior_versions[-1]]["fingerprint"] == list(
            fingerprint
        ):
            continue
        rows = filter_valid_events(read_batches(tables, PAYMENTS, [batch_no]), PAYMENTS)
        rows = rows.select(BATCH_NO, ROW_SEQ, *_VALUE_COLUMNS)
        version = first_version = len(commits) + 1
        if prior_versions:
            base_version = commits[prior_versions[-1]]["first_version"]
            stored_df = ledger.read(
                [v for v in prior_versions if v >= base_version]
            ).drop("era")
            if stored_df.subtract(rows).isEmpty():
                rows = rows.subtract(stored_df)
                first_version = base_version
            else:
                era += 1
        metadata = {
            BATCH_NO: batch_no,
            "fingerprint": fingerprint,
            "era": era,
            "first_version": first_version,
        }
        ledger.append(version, rows.withColumn("era", lit(era)), metadata)
    return ledger


def refresh_monthly_revenue(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Adds each batch's new payments to the stored monthly totals, rewriting only affected months.

    Returns the delta and the running totals for each batch and affected month.
    """
    folder = target or new_scratch_path(spark, "revenue")
    ledger = _update_ledger(spark, source, folder)
    totals = get_monthly_totals_table(spark, folder)
    deltas = AppendTable(
        spark, f"{folder}/additions", f"{BATCH_NO} int, {_MONTHLY_TOTALS_SCHEMA}"
    )
    for version in ledger.notes():
        if not totals.holds(version):
            totals.merge(
                version,
                deltas.append(version, _compute_version_deltas(ledger, version)),
            )

    running_window = Window.partitionBy("month").orderBy(BATCH_NO)
    return (
        _aggregate_by_batch_and_month(deltas.read())
        .toDF(BATCH_NO, "month", "added_count", "added_revenue")
        .filter(col("added_count") > 0)
        .withColumn("payment_count", F.sum("added_count").over(running_window))
        .withColumn(
            "monthly_revenue",
            F.sum("added_revenue").over(running_window).cast(MONEY_TOTAL_TYPE),
        )
    )


def get_monthly_totals_table(spark: SparkSession, target: str) -> MergeTable:
    """Returns the table that `refresh_monthly_revenue` maintains under `target`."""
    aggregations = {
        "payment_count": F.sum("payment_count"),
        "monthly_revenue": F.sum("monthly_revenue").cast(MONEY_TOTAL_TYPE),
    }
    return MergeTable(
        spark, f"{target}/months", _MONTHLY_TOTALS_SCHEMA, ["month"], aggregations
    )


def _compute_version_deltas(ledger: AppendTable, version: int) -> DataFrame:
    """Computes a version's deltas. A duplicate that sorts earlier replaces the counted payment."""

    def dedup_payments(rows: DataFrame, alias: str) -> DataFrame:
        positioned_df = rows.withColumn("place", struct(*_POSITION_COLUMNS))
        deduped_df = dedup_keep_first(positioned_df, PAYMENTS.key, "place")
        return deduped_df.select("payment_id", struct("*").alias(alias))

    def build_delta(payment: Column, sign: int) -> Column:
        return struct(
            payment[BATCH_NO].alias(BATCH_NO),
            month_key(payment["payment_date"]).alias("month"),
            lit(sign).alias("payment_count"),
            (sign * payment["amount"]).alias("monthly_revenue"),
        )

    incoming_df = ledger.read([version])
    new = col("new")
    old = col("old")
    existing_df = ledger.read(range(version)).join(
        incoming_df, "payment_id", "left_semi"
    )
    return _aggregate_by_batch_and_month(
        dedup_payments(incoming_df, "new")
        .join(dedup_payments(existing_df, "old"), "payment_id", "left")
        .filter(old.isNull() | (new["place"] < old["place"]))
        .select(inline(array(build_delta(new, 1), build_delta(old, -1))))
        .filter(col("month").isNotNull())
    )


def _aggregate_by_batch_and_month(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy(BATCH_NO, "month").agg(
        F.sum("payment_count").alias("payment_count"),
        F.sum("monthly_revenue").cast(MONEY_TOTAL_TYPE).alias("monthly_revenue"),
    )


def upsert_payment_corrections(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upserts payments into a stored table, keeping the latest valid record for each payment.

    The standard load keeps the first record, so it misses corrections. Returns the table, with each
    payment's number of `versions` and its `first_status`.
    """
    folder = target or new_scratch_path(spark, "payments")
    update_columns = _VALUE_COLUMNS[1:]
    ledger = _update_ledger(spark, source, folder)
    payments = MergeTable(
        spark,
        folder,
        f"{_VALUE_SCHEMA}, versions bigint, first_status string,"
        f" first_place {_POSITION_TYPE}, place {_POSITION_TYPE}",
        keys=PAYMENTS.key,
        combine={
            **{name: max_by(name, "place") for name in update_columns},
            "versions": F.sum("versions"),
            "first_status": min_by("first_status", "first_place"),
            "first_place": F.min("first_place"),
            "place": F.max("place"),
        },
    )
    for version in ledger.notes():
        if not payments.holds(version):
            incoming_df = ledger.read([version]).select(
                *_VALUE_COLUMNS,
                lit(1).alias("versions"),
                col("payment_status").alias("first_status"),
                struct(*_POSITION_COLUMNS).alias("first_place"),
                struct(*_POSITION_COLUMNS).alias("place"),
            )
            payments.merge(version, incoming_df)
    return payments.read().select(
        "payment_id", f"place.{ROW_SEQ}", *update_columns, "versions", "first_status"
    )
