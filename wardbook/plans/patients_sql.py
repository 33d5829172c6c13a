"""DuckDB SQL equivalents of the patient reports."""

from wardbook.functions import values_sql as read
from wardbook.plans.hospital_sql import DISEASE_LINKS, PATIENTS, PAYMENTS, VISITS

DISEASE_PATIENT_COUNTS = f"""
SELECT disease_name, count(*) AS patient_count FROM {DISEASE_LINKS} GROUP BY 1 ORDER BY 2 DESC, 1
"""

MULTI_DISEASE_PATIENTS = f"""
SELECT patient_id, count(*) AS chronic_diseases_count FROM {DISEASE_LINKS}
GROUP BY 1 HAVING count(*) > 1 ORDER BY 2 DESC, 1
"""

TOP_REPEAT_PATIENTS = f"""
SELECT patient_id, first_name || ' ' || last_name AS patient_name, age, gender,
       count(*) AS total_visits
FROM {PATIENTS} JOIN {VISITS} USING (patient_id)
GROUP BY ALL HAVING count(*) > 1 ORDER BY total_visits DESC, patient_id LIMIT 10
"""

NEW_PATIENTS_PER_MONTH = f"""
WITH admissions AS (
    SELECT min(visit_date) AS admitted
    FROM {PATIENTS} LEFT JOIN {VISITS} USING (patient_id) GROUP BY patient_id)
SELECT year(admitted)::INTEGER AS year, month(admitted)::INTEGER AS month, count(*) AS new_patients
FROM admissions GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

AGE_HISTOGRAM_BY_GENDER = f"""
WITH aged AS (
    SELECT gender, age FROM {PATIENTS}
    WHERE gender IN ('male', 'female') AND age BETWEEN 0 AND 120),
sized AS (
    SELECT *, (SELECT CASE WHEN max(age) - min(age) < 30 THEN 1
                           WHEN max(age) // 2 - min(age) // 2 < 30 THEN 2 ELSE 5 END
               FROM aged) AS width
    FROM aged)
SELECT gender, age // width * width AS bin_start, age // width * width + width AS bin_end,
       count(*) AS count
FROM sized GROUP BY ALL
"""

PATIENT_DEMOGRAPHICS = " UNION ALL ".join(f"""
    SELECT '{dimension}' AS dimension, {dimension} AS group_value, count(*) AS patients,
           avg(age) FILTER (age BETWEEN 0 AND 120) AS avg_age,
           avg(height_cm) FILTER (height_cm > 0) AS avg_height_cm,
           avg(weight_kg) FILTER (weight_kg > 0) AS avg_weight_kg,
           avg(visits_count) FILTER (visits_count >= 0) AS avg_visits
    FROM {PATIENTS} GROUP BY {dimension}""" for dimension in ("gender", "city"))

PATIENT_SUMMARY = f"""
WITH came AS (
    SELECT patient_id, count(*) AS n, max(visit_date) AS last_visit FROM {VISITS} GROUP BY 1),
ill AS (SELECT patient_id, count(DISTINCT disease_name) AS n FROM {DISEASE_LINKS} GROUP BY 1),
billed AS (
    SELECT patient_id, sum(amount) FILTER (payment_status = 'completed') AS paid,
           sum(amount) FILTER (payment_status = 'pending') AS pending
    FROM {PAYMENTS} GROUP BY 1)
SELECT patient_id, visits_count AS declared_visits, coalesce(came.n, 0) AS visits, last_visit,
       coalesce(ill.n, 0) AS diseases, coalesce(paid, 0)::DECIMAL(20,2) AS paid,
       coalesce(pending, 0)::DECIMAL(20,2) AS pending
FROM {PATIENTS} LEFT JOIN came USING (patient_id) LEFT JOIN ill USING (patient_id)
LEFT JOIN billed USING (patient_id)
"""

VISIT_FREQUENCY = f"""
WITH gaps AS (
    SELECT *, nullif(visit_date - lag(visit_date) OVER (PARTITION BY patient_id
                                                        ORDER BY visit_date), 0) AS gap
    FROM {VISITS})
SELECT patient_id, count(*) AS visits, count(DISTINCT visit_date) AS visit_days,
       avg(gap) AS avg_gap_days, max(gap)::INTEGER AS max_gap_days,
       count(*) FILTER (gap <= 30) AS returns_within_30_days
FROM gaps GROUP BY patient_id
"""

SHARED_PHONE_GROUPS = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT patient_id, {read.trim("entry")} AS phone FROM contacts
    WHERE kind = 'patient_phone' AND patient_id IS NOT NULL
      AND regexp_full_match(phone, '[0-9]{{11}}')),
shared AS (SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY phone) <= 20),
links AS (
    SELECT a.patient_id AS here, b.patient_id AS there FROM shared a JOIN shared b USING (phone)),
reach AS (
    SELECT patient_id, patient_id AS other FROM pairs
    UNION SELECT patient_id, there FROM reach JOIN links ON other = here)
SELECT patient_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY patient_id
"""
