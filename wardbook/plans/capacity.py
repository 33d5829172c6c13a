"""Doctor scheduling: earliest available appointments and overlapping bookings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    isnull,
    lead,
    lit,
    pmod,
    regexp_extract,
    struct,
    timestamp_add,
    when,
)

from wardbook.functions.values import SECONDS_PER_DAY, epoch_seconds, trim_whitespace
from wardbook.model import DOCTOR_DEPARTMENTS, TIMESTAMP_TYPE
from wardbook.operators.clean import drop_missing
from wardbook.operators.joins import find_hot_keys, spread_join
from wardbook.operators.ordering import with_prefix_sums
from wardbook.plans.hospital import HospitalViews
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import Source

SCHEDULE_START = datetime(2025, 1, 1)

_HOUR_PATTERN = "(1[0-2]|[1-9]) ([AP])M"
_OPENING_HOURS_PATTERN = rf"\A{_HOUR_PATTERN} - {_HOUR_PATTERN}\z"


def earliest_free_appointments(
    spark: SparkSession,
    source: Source,
    as_of: datetime = SCHEDULE_START,
    slot_minutes: int = 15,
) -> DataFrame:
    """Return the start of the earliest bookable slot at or after `as_of`, as `free_at`.

    The slot must fit within one day's working hours for the department and must not overlap the
    doctor's bookings in any department. Departments whose hours are not in the format `8 AM - 5 PM`
    are treated as closed and get null. A closing time at or before opening falls on the next day.

    `level` gives each row's grain: a doctor-department pair (`assignment`), a doctor across all
    departments (`doctor`), or a department across all doctors (`department`). Ties are broken by
    the lowest ids.
    """
    if slot_minutes < 1:
        raise ValueError("slot_minutes must be at least 1")
    hospital = HospitalViews(spark, source)
    assignment_key = DOCTOR_DEPARTMENTS.key
    level = col("level")
    start = lit(str(as_of)).cast(TIMESTAMP_TYPE)
    slot_seconds = 60 * slot_minutes
    assignments_df = drop_missing(
        hospital.rows(DOCTOR_DEPARTMENTS, *assignment_key), assignment_key
    ).select(*assignment_key)
    hot_keys = find_hot_keys(assignments_df, assignment_key)
    hours_df = _parse_opening_hours(hospital.departments("working_hours"))
    assignments_df = spread_join(
        assignments_df.distinct(),
        hours_df,
        ["department_id"],
        "inner",
        hot_keys["department_id"],
    )

    # Departments with the same hours share a result, and a doctor has at most 576 such schedules.
    schedule_key = ["doctor_id", "opens", "length"]
    schedules_df = (
        assignments_df.filter(col("length") >= slot_seconds)
        .select(*schedule_key)
        .distinct()
    )
    start_epoch = epoch_seconds(start) + int(as_of.microsecond > 0)
    gaps_df = _find_free_intervals(
        hospital.bookings(), schedules_df.select("doctor_id"), start_epoch, slot_seconds
    )
    since_opening = pmod(col("free_from") - col("opens"), lit(SECONDS_PER_DAY))
    wait_seconds = when(
        since_opening + slot_seconds > col("length"), SECONDS_PER_DAY - since_opening
    )
    slot_start = col("free_from") + wait_seconds.otherwise(0)
    earliest_df = (
        spread_join(gaps_df, schedules_df, ["doctor_id"], "inner")
        .filter(col("free_to").isNull() | (slot_start + slot_seconds <= col("free_to")))
        .groupBy(*schedule_key)
        .agg(F.min(slot_start).alias("second"))
    )
    free_at = timestamp_add(
        "SECOND", "best.second", lit("1970-01-01").cast(TIMESTAMP_TYPE)
    )
    return (
        spread_join(
            assignments_df, earliest_df, schedule_key, "left", hot_keys["doctor_id"]
        )
        .withColumn("level", explode(lit(["assignment", "doctor", "department"])))
        .groupBy(
            level,
            when(level != "department", col("doctor_id")),
            when(level != "doctor", col("department_id")),
        )
        .agg(F.min(struct(isnull("second"), "second", *assignment_key)).alias("best"))
        .select(
            level,
            *(f"best.{c}" for c in assignment_key),
            start.alias("as_of"),
            free_at.alias("free_at"),
        )
    )


def _parse_opening_hours(departments: DataFrame) -> DataFrame:
    """Parse working hours into `opens` (seconds since midnight) and `length` (seconds open)."""
    hours = trim_whitespace("working_hours")

    def parse_second_of_day(group_index: int) -> Column:
        hour, am_pm = (
            regexp_extract(hours, _OPENING_HOURS_PATTERN, group_index + i)
            for i in range(2)
        )
        return 3600 * (hour.try_cast("int") % 12 + when(am_pm == "P", 12).otherwise(0))

    duration = (
        pmod(parse_second_of_day(3) - parse_second_of_day(1) - 1, lit(SECONDS_PER_DAY))
        + 1
    )
    return departments.select(
        "department_id", parse_second_of_day(1).alias("opens"), duration.alias("length")
    )


def _find_free_intervals(
    bookings: DataFrame, doctors: DataFrame, start: Column, slot_seconds: int
) -> DataFrame:
    """Return each doctor's free intervals of at least `slot_seconds` from `start` onwards.

    The last interval is open-ended. No slot fits between bookings that start within one slot length
    of each other, so they are merged before the shuffle. This leaves at most one row per slot-sized
    time bucket, even for the busiest doctor.
    """
    begins, ends = col("begins"), col("ends")
    busy_df = (
        bookings.select(
            "doctor_id", epoch_seconds("starts_at"), epoch_seconds("ends_at")
        )
        .toDF("doctor_id", "begins", "ends")
        .filter(ends > start)
        .withColumn("begins", greatest(begins, start))
        .union(doctors.select("doctor_id", start, start))
        .groupBy("doctor_id", floor(begins / slot_seconds))
        .agg(F.min(begins).alias("begins"), F.max(ends).alias("ends"))
    )
    doctor_window = Window.partitionBy("doctor_id").orderBy(begins)
    gaps_df = busy_df.select(
        "doctor_id",
        F.max(ends).over(doctor_window).alias("free_from"),
        lead(begins).over(doctor_window).alias("free_to"),
    )
    return gaps_df.filter(
        col("free_to").isNull() | (col("free_from") + slot_seconds <= col("free_to"))
    )


def double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings that overlap another for the same doctor, with the count in `clashes`.

    Back-to-back bookings do not overlap. A sweep line avoids a self-join: a booking overlaps those
    that start before it ends, excluding itself and those that have ended by its start. Both counts
    are prefix sums over the doctor's start and end events.
    """
    columns = "booking_id", "doctor_id", "department_id", "starts_at", "ends_at"
    bookings = HospitalViews(spark, source).bookings("department_id").select(*columns)
    is_start = col("is_start")
    event_epoch = epoch_seconds(
        when(is_start, col("starts_at")).otherwise(col("ends_at"))
    )
    # Within a second, ends sort before starts. The salt only allows skewed timestamps to be split.
    salt = pmod(F.hash("booking_id"), lit(4096)) / 4096
    events_df = (
        materialize(bookings, "bookings")
        .withColumn("is_start", explode(lit([True, False])))
        .withColumn("moment", 2 * event_epoch + is_start.cast("int") + salt)
    )
    overlap_count = F.sum(when(is_start, -col("ended")).otherwise(col("begun"))) - 1
    return (
        with_prefix_sums(
            events_df, ["doctor_id"], "moment", {"begun": is_start, "ended": ~is_start}
        )
        .groupBy(*columns)
        .agg(overlap_count.alias("clashes"))
        .filter(col("clashes") > 0)
    )
