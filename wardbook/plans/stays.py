"""Inpatient stays: daily bed occupancy, length of stay and readmissions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wardbook.functions.values import SECONDS_PER_DAY, epoch_seconds
from wardbook.model import ADMISSIONS, ROW_SEQ
from wardbook.operators.dedup import dedup_keep_last
from wardbook.operators.joins import find_hot_keys, spread_join
from wardbook.operators.ordering import with_prefix_sums, with_previous_row
from wardbook.plans.hospital import HospitalViews, filter_valid_events
from wardbook.sources.scratch import materialize, materialize_with_metrics
from wardbook.sources.tables import Source

# Placeholder patient id that the front desk uses for walk-ins, who are all different people.
SHARED_ACCOUNT_ID = 1


def build_hospital_stays(hospital: HospitalViews, shared_account: int) -> DataFrame:
    """Return one row per stay in a known department, with `began` and `ended` in epoch seconds.

    A row is valid if it has all three ids, an admission time, and no discharge before that time.
    Rows are resent to add a discharge, so each admission is deduplicated to its latest valid row.
    `place` is a sort key that orders a patient's stays by start time, then admission id. Stays
    cannot overlap: each ends at the earlier of its discharge and `next_began`, and is open if it
    has neither. Stays of the shared account do not end one another.
    """
    raw = hospital.tables[ADMISSIONS.name]
    began = col("began")
    stays = filter_valid_events(raw, ADMISSIONS, "discharged_at").filter(
        col("discharged_at").isNull() | (col("discharged_at") >= col("admitted_at"))
    )
    if ROW_SEQ in stays.columns:
        stays = dedup_keep_last(stays, ADMISSIONS.key)
    hot_keys = find_hot_keys(raw, ["department_id"])["department_id"]
    sort_key = began.cast("decimal(12,0)") * lit(Decimal(2**64)) + col("admission_id")
    stays = (
        spread_join(
            stays, hospital.departments(), ["department_id"], "left_semi", hot_keys
        )
        .withColumn("began", epoch_seconds("admitted_at"))
        .withColumn("discharged", epoch_seconds("discharged_at"))
        .select(
            "patient_id",
            "department_id",
            "began",
            "discharged",
            sort_key.alias("place"),
        )
    )
    reverse_keyed = materialize(stays, "stays").withColumns(
        {"back": -col("place"), "day": -floor(began / SECONDS_PER_DAY)}
    )
    is_individual = col("patient_id") != shared_account
    return (
        with_previous_row(reverse_keyed, ["patient_id"], "day", "back", ["began"])
        .withColumn("next_began", when(is_individual, col("previous.began")))
        .withColumn("ended", least("discharged", "next_began"))
        .select("patient_id", "department_id", "place", "began", "next_began", "ended")
    )


def daily_patient_turnover(
    spark: SparkSession, source: Source, shared_account: int = SHARED_ACCOUNT_ID
) -> DataFrame:
    """Count admissions, discharges and beds occupied overnight, per department and day.

    Stays come from `build_hospital_stays`, so a transfer counts as one discharge and one admission.
    Each department has a row for every day from its first admission to the last admission or
    discharge in any department.
    """

    def build_event(time_col: str, inflow: int, outflow: int) -> Column:
        day = floor(col(time_col) / SECONDS_PER_DAY).cast("int")
        return struct(
            day.alias("moved"), lit(inflow).alias("came"), lit(outflow).alias("went")
        )

    daily_counts, metrics = materialize_with_metrics(
        build_hospital_stays(HospitalViews(spark, source), shared_account)
        .select(
            "department_id",
            inline(array(build_event("began", 1, 0), build_event("ended", 0, 1))),
        )
        .filter(col("moved").isNotNull())
        .groupBy("department_id", "moved")
        .agg(F.sum("came").alias("came"), F.sum("went").alias("went")),
        "moves",
        last_day=F.max("moved"),
    )
    by_day = Window.partitionBy("department_id").orderBy("moved")
    unchanged_until = coalesce(
        lead("moved").over(by_day) - 1, lit(metrics.get("last_day"))
    )
    has_events = col("day") == col("moved")
    return (
        daily_counts.withColumn(
            "occupied_beds", F.sum(col("came") - col("went")).over(by_day)
        )
        .withColumn("unchanged_until", unchanged_until)
        .withColumn("day", explode(sequence("moved", "unchanged_until")))
        .select(
            "department_id",
            date_from_unix_date("day").alias("day"),
            when(has_events, col("came")).otherwise(0).alias("admissions"),
            when(has_events, col("went")).otherwise(0).alias("discharges"),
            "occupied_beds",
        )
    )


def stay_length_and_readmissions(
    spark: SparkSession,
    source: Source,
    shared_account: int = SHARED_ACCOUNT_ID,
    within_days: int = 30,
) -> DataFrame:
    """Compute the average length of stay and the readmission rate per discharging department.

    A *spell* is a sequence of stays from `build_hospital_stays`, each beginning exactly when the
    previous one ends. It is attributed to its last stay's department and counted once that stay
    has ended. It is `transferred` if it spans departments, and `readmitted` if the patient's next
    spell begins within `within_days` times 24 hours. The shared account is excluded.
    """
    began = col("began")
    ended = col("ended")
    next_began = col("next_began")
    stays = build_hospital_stays(HospitalViews(spark, source), shared_account)
    stays = materialize(stays.filter(col("patient_id") != shared_account), "ends")
    is_spell_end = ~(next_began == ended).eqNullSafe(True)
    spells = (
        with_prefix_sums(stays, ["patient_id"], "place", {"spell": is_spell_end})
        .groupBy("patient_id", "spell")
        .agg(
            F.min(began).alias("began"),
            (F.min("department_id") != F.max("department_id")).alias("is_transferred"),
            F.max(when(is_spell_end, col("department_id"))).alias("department_id"),
            F.max(when(is_spell_end, ended)).alias("ended"),
            F.max(when(is_spell_end, next_began)).alias("next_began"),
        )
    )
    readmission_count = count_if(next_began - ended <= within_days * SECONDS_PER_DAY)
    return (
        spells.filter(ended.isNotNull())
        .groupBy("department_id")
        .agg(
            count("*").alias("spells"),
            count_if("is_transferred").alias("transferred"),
            (F.sum(ended - began) / count("*") / SECONDS_PER_DAY).alias("avg_days"),
            readmission_count.alias("readmitted"),
            (100 * readmission_count / count("*")).alias("readmitted_pct"),
        )
    )
