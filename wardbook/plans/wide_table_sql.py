"""DuckDB SQL for building the wide table and parsing its CSV export."""

from wardbook.functions import values_sql as read
from wardbook.plans.hospital_sql import (
    DATED_VISITS,
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    PAYMENTS,
    TYPED_RECORDS,
    first_row_per_key,
)

WIDE_TABLE = f"""
SELECT payment_id, coalesce(r.doctor_id, a.doctor_id) AS doctor_id, d.gender, d.age,
       years_of_experience, salary, department_name, num_staff, equipment_name, p.patient_id,
       t.age AS age_patient, country, visits_count, disease_name, severity_level,
       prescription_cost, record_date, {read.time("appointment_date")} AS appointment_date,
       visit_date, amount, method, payment_status, payment_date,
       strftime(payment_date, '%Y-%m') AS month_year
FROM {PAYMENTS} p
LEFT JOIN {first_row_per_key("record_id", TYPED_RECORDS)} r USING (record_id)
LEFT JOIN {first_row_per_key("appointment_id", "appointments")} a USING (appointment_id)
LEFT JOIN {DOCTORS} d ON d.doctor_id = coalesce(r.doctor_id, a.doctor_id)
LEFT JOIN {DEPARTMENTS} w ON w.department_id = coalesce(p.department_id, r.department_id)
LEFT JOIN {PATIENTS} t ON t.patient_id = p.patient_id
LEFT JOIN (SELECT patient_id, max(visit_date) AS visit_date FROM {DATED_VISITS} GROUP BY 1) v
    ON v.patient_id = p.patient_id
LEFT JOIN (SELECT patient_id, min(disease_name) AS disease_name FROM chronic_diseases GROUP BY 1) c
    ON c.patient_id = p.patient_id
LEFT JOIN (SELECT department_id, min(equipment_name) AS equipment_name
           FROM department_equipment GROUP BY 1) e
    ON e.department_id = coalesce(p.department_id, r.department_id)
"""

_UNQUOTE_EXPR = """CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END"""

TYPED_LINES = f"""
WITH split AS (
    SELECT row_seq, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
    FROM dashboard_lines WHERE csv_line <> ''),
fields AS (
    SELECT row_seq, [CASE WHEN y NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN y END
                     FOR y IN [{_UNQUOTE_EXPR} FOR x IN parts]] AS f
    FROM split WHERE len(parts) <= 23)
SELECT row_seq, {read.whole("f[1]", "BIGINT")} AS doctor_id, f[2] AS gender,
       {read.whole("f[3]")} AS age, {read.whole("f[4]")} AS years_of_experience,
       {read.parse_decimal("f[5]")} AS salary, f[6] AS department_name,
       {read.whole("f[7]")} AS num_staff, f[8] AS equipment_name,
       {read.whole("f[9]", "BIGINT")} AS patient_id, {read.whole("f[10]")} AS age_patient,
       f[11] AS country, {read.whole("f[12]")} AS visits_count, f[13] AS disease_name,
       f[14] AS severity_level, {read.parse_decimal("f[15]")} AS prescription_cost,
       {read.date("f[16]")} AS record_date, {read.time("f[17]")} AS appointment_date,
       f[18] AS notes, {read.date("f[19]")} AS visit_date, {read.parse_decimal("f[20]")} AS amount,
       f[21] AS method, f[22] AS payment_status, {read.time("f[23]")} AS payment_date,
       strftime(payment_date, '%Y-%m') AS month_year
FROM fields
"""
