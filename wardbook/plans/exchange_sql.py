"""DuckDB SQL queries for the expected results of CSV and SQL database round trips."""

from wardbook.plans.hospital_sql import VISITS
from wardbook.plans.quality_sql import COLUMN_NULL_PROFILE

EXPORTED_APPOINTMENTS = """
SELECT batch_no, row_number() OVER (PARTITION BY batch_no ORDER BY row_seq) AS position,
       appointment_id, doctor_id, patient_id, nullif(appointment_date, '') AS appointment_date,
       nullif(notes, '') AS notes
FROM appointments
"""

COPIED_VISITS = f"SELECT visit_id, patient_id, visit_date FROM {VISITS}"

PROFILE_BEFORE_AND_AFTER = f"""
WITH cells AS (
    SELECT *, table_name = 'payments' AND column_name = 'department_id'
              AND (SELECT count(department_id) FROM departments) > 0 AS filled
    FROM ({COLUMN_NULL_PROFILE}))
SELECT table_name, row_count, count(*)::INTEGER AS column_count,
       sum(null_count)::BIGINT AS nulls_before, avg(null_pct) AS null_pct_before,
       sum(if(filled, 0, null_count))::BIGINT AS nulls_after,
       avg(if(filled, 0, null_pct)) AS null_pct_after, row_count AS rows_exported
FROM cells GROUP BY 1, 2
"""
