"""DuckDB SQL queries for free appointments and double bookings."""

from wardbook.functions import values_sql as read
from wardbook.plans.hospital_sql import DEPARTMENTS, first_row_per_key

_TYPED_BOOKINGS = f"""(
    SELECT * REPLACE ({read.time("starts_at")} AS starts_at,
                      {read.whole("duration_minutes")} AS duration_minutes)
    FROM bookings)"""

_IS_VALID = "doctor_id IS NOT NULL AND starts_at IS NOT NULL AND duration_minutes > 0"

BOOKINGS = f"""(
    SELECT booking_id, doctor_id, department_id, starts_at,
           starts_at + to_minutes(duration_minutes) AS ends_at
    FROM {first_row_per_key("booking_id", _TYPED_BOOKINGS, _IS_VALID)})"""

DOUBLE_BOOKINGS = f"""
WITH clean AS MATERIALIZED {BOOKINGS}
SELECT a.*, count(*) AS clashes
FROM clean a JOIN clean b USING (doctor_id)
WHERE a.booking_id <> b.booking_id AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
GROUP BY ALL
"""

_OPENING_HOURS_PATTERN = r"^(1[0-2]|[1-9]) [AP]M - (1[0-2]|[1-9]) [AP]M$"

FREE_APPOINTMENTS = f"""
WITH busy AS MATERIALIZED (
    SELECT doctor_id, epoch(starts_at)::BIGINT AS begins, epoch(ends_at)::BIGINT AS ends
    FROM {BOOKINGS}),
hours AS (
    SELECT department_id, list_transform(
        string_split(regexp_extract({read.trim("working_hours")}, '{_OPENING_HOURS_PATTERN}'), ' - '),
        lambda clock: 3600 * hour(try_strptime(clock, '%I %p'))) AS clocks
    FROM {DEPARTMENTS}),
posts AS (
    SELECT DISTINCT doctor_id, department_id, TIMESTAMP '2025-01-01' AS as_of, clocks[1] AS opens,
           (clocks[2] - clocks[1] + 86399) % 86400 + 1 AS length
    FROM doctor_departments JOIN hours USING (department_id) WHERE doctor_id IS NOT NULL),
tries AS (
    SELECT *, (free - opens) % 86400 AS since,
           if(since + 900 <= length, free, free + 86400 - since) AS moment
    FROM (SELECT *, epoch(as_of)::BIGINT AS free FROM posts
          UNION SELECT posts.*, ends FROM posts JOIN busy USING (doctor_id)
          WHERE ends > epoch(as_of))),
slots AS (
    SELECT doctor_id, department_id, as_of, make_timestamp(1000000 * min(moment)) AS free_at
    FROM posts LEFT JOIN (
        SELECT doctor_id, department_id, moment FROM tries
        WHERE NOT EXISTS (
            FROM busy WHERE busy.doctor_id = tries.doctor_id
              AND begins < moment + 900 AND moment < ends)) USING (doctor_id, department_id)
    GROUP BY ALL)
SELECT level, slots.*
FROM slots, (VALUES ('assignment'), ('doctor'), ('department')) levels(level)
QUALIFY row_number() OVER (
    PARTITION BY level, if(level = 'department', NULL, doctor_id),
                 if(level = 'doctor', NULL, department_id)
    ORDER BY free_at NULLS LAST, doctor_id, department_id) = 1
"""
