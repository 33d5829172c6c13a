"""DuckDB SQL equivalents of the department, visit and appointment reports."""

from wardbook.plans.hospital_sql import (
    APPOINTMENTS,
    DEPARTMENTS,
    RECORDS,
    VISITS,
    first_row_per_key,
)

DEPARTMENT_DOCTOR_COUNTS = f"""
SELECT department_name, count(*) AS doctor_count
FROM {DEPARTMENTS}
JOIN {first_row_per_key("doctor_id, department_id", "doctor_departments")} USING (department_id)
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

DEPARTMENT_UTILIZATION = f"""
SELECT department_name, emergency_support, count(*) AS departments,
       sum(current_occupancy)::BIGINT AS occupancy, sum(max_capacity)::BIGINT AS capacity,
       sum(current_occupancy) / sum(max_capacity) AS utilization
FROM {DEPARTMENTS} WHERE max_capacity > 0 AND current_occupancy >= 0 GROUP BY 1, 2
"""

DEPARTMENT_USAGE = f"""
SELECT department_id, department_name, count(*) AS records, count(DISTINCT patient_id) AS patients
FROM {RECORDS} JOIN {DEPARTMENTS} USING (department_id) GROUP BY 1, 2 ORDER BY 3 DESC, 1
"""

PATIENT_FLOW = f"""
WITH steps AS (
    SELECT lag(department_name) OVER history AS from_department, department_name AS to_department,
           record_date - lag(record_date) OVER history AS days
    FROM {RECORDS} JOIN {DEPARTMENTS} USING (department_id) WHERE department_name IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY record_date, record_id))
SELECT from_department, to_department, count(*) AS moves, avg(days) AS avg_days,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_department) AS pct
FROM steps WHERE from_department IS NOT NULL GROUP BY 1, 2
"""

DAILY_VISITS_FILLED = f"""
WITH clean AS {VISITS},
calendar AS (
    SELECT unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE
        AS visit_date
    FROM clean)
SELECT visit_date, count(visit_id) AS count
FROM calendar LEFT JOIN clean USING (visit_date) GROUP BY 1 ORDER BY 1
"""

APPOINTMENT_TRENDS = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', appointment_date)::DATE AS period_start,
           count(*) AS appointments, min(appointment_date) AS earliest
    FROM {APPOINTMENTS} GROUP BY 2""" for grain in ("day", "quarter"))
