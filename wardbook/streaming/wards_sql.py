"""DuckDB batch queries that compute the final results of the visit and treatment streaming jobs."""

from wardbook.plans.hospital_sql import DEPARTMENTS, RECORDS, VISITS

DAILY_VISITS = f"""
SELECT visit_date, count(*) AS visits, count(DISTINCT patient_id) AS patients
FROM {VISITS} GROUP BY visit_date
"""

EMERGENCY_LOAD = f"""
SELECT department_id, date_trunc('week', record_date)::DATE AS week_start, count(*) AS records,
       count(*) FILTER (severity_level = 'critical') AS critical_records,
       CASE WHEN max_capacity > 0 THEN count(*) / max_capacity END AS records_per_bed
FROM {RECORDS} JOIN {DEPARTMENTS} USING (department_id)
WHERE emergency_support GROUP BY 1, 2, max_capacity
"""
