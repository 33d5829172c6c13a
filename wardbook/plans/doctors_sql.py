"""DuckDB SQL queries for the doctor reports."""

from wardbook.functions import values_sql as read
from wardbook.plans.hospital_sql import (
    APPOINTMENTS,
    DOCTORS,
    RECORDS,
    first_row_per_key,
)

_RATED_DOCTORS = f"(SELECT * FROM {DOCTORS} WHERE rating_avg BETWEEN 1 AND 5)"

TOP_DOCTORS_BY_VISITS = f"""
SELECT doctor_id, first_name || ' ' || last_name AS doctor_name, specialization,
       count(*) AS total_visits, rating_avg, salary
FROM {DOCTORS} JOIN {APPOINTMENTS} USING (doctor_id)
GROUP BY ALL ORDER BY total_visits DESC, doctor_id LIMIT 10
"""

TOP_RATED_DOCTORS = f"""
SELECT row_number() OVER (ORDER BY rating_avg DESC, doctor_id)::INTEGER AS position, doctor_id,
       first_name || ' ' || last_name AS doctor_name, specialization, rating_avg
FROM {_RATED_DOCTORS} ORDER BY 1 LIMIT 10
"""

RATING_DISTRIBUTION = f"""
SELECT (floor(rating_avg * 2) / 2)::DECIMAL(2,1) AS band_start,
       (floor(rating_avg * 2) / 2 + 0.5)::DECIMAL(2,1) AS band_end, count(*) AS doctors
FROM {_RATED_DOCTORS} GROUP BY 1, 2
"""

RATING_SALARY_CORRELATION = f"""
SELECT count(*) AS doctors, nullif(corr(rating_avg, salary), 'NaN'::DOUBLE) AS correlation
FROM {_RATED_DOCTORS} WHERE salary IS NOT NULL
"""

SALARY_BOX_STATS = f"""
WITH paid AS (SELECT specialization, salary FROM {DOCTORS} WHERE salary IS NOT NULL),
boxes AS (
    SELECT specialization, quantile_cont(salary::DECIMAL(18,4), [0.25, 0.5, 0.75]) AS q
    FROM paid GROUP BY specialization),
judged AS (
    SELECT *, salary BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM paid JOIN boxes USING (specialization))
SELECT specialization, count(*) AS doctors,
       q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
       min(salary) FILTER (inside) AS whisker_low, max(salary) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM judged GROUP BY specialization, q
"""

SALARY_REGRESSION = f"""
WITH points AS (
    SELECT specialization, rating_avg AS x, years_of_experience AS z, salary AS y FROM {_RATED_DOCTORS}
    WHERE specialization IS NOT NULL AND salary IS NOT NULL AND years_of_experience IS NOT NULL),
moments AS (
    SELECT specialization, count(*) AS doctors, avg(x) AS mx, avg(z) AS mz, avg(y) AS my,
           var_pop(x) AS xx, var_pop(z) AS zz, var_pop(y) AS yy,
           covar_pop(x, z) AS xz, covar_pop(x, y) AS xy, covar_pop(z, y) AS zy
    FROM points GROUP BY specialization),
slopes AS (
    SELECT *, CASE WHEN doctors >= 4 AND xx * zz - xz * xz > 1e-12 THEN xx * zz - xz * xz END AS d,
           (xy * zz - zy * xz) / d AS per_rating_point, (zy * xx - xy * xz) / d AS per_year
    FROM moments)
SELECT specialization, doctors, my - per_rating_point * mx - per_year * mz AS intercept,
       per_rating_point, per_year, (per_rating_point * xy + per_year * zy) / nullif(yy, 0) AS r2
FROM slopes
"""

WORKLOAD_BY_SPECIALIZATION = f"""
WITH assignments AS (
    SELECT doctor_id, {read.number("workload_hours_week")} AS given,
           TRY_CAST(round_even(given, 0) AS INTEGER) AS hours
    FROM {first_row_per_key("doctor_id, department_id", "doctor_departments")})
SELECT specialization, count(DISTINCT doctor_id) AS doctors, count(*) AS assignments,
       sum(hours)::BIGINT AS total_hours,
       sum(hours) / count(DISTINCT doctor_id) AS avg_hours_per_doctor
FROM assignments JOIN {DOCTORS} USING (doctor_id)
WHERE given >= 0 AND hours IS NOT NULL GROUP BY specialization
"""

DOCTOR_SCORECARD = f"""
WITH contacts_made AS (
    SELECT doctor_id, patient_id, appointment_id FROM {APPOINTMENTS}
    UNION ALL BY NAME
    SELECT doctor_id, patient_id, record_id, severity_level, prescription_cost AS cost
    FROM {RECORDS})
SELECT doctor_id, specialization, rating_avg, count(appointment_id) AS appointments,
       count(record_id) AS records, count(DISTINCT patient_id) AS patients,
       count(*) FILTER (severity_level = 'critical') AS critical_records,
       coalesce(sum(cost) FILTER (cost >= 0), 0)::DECIMAL(20,2) AS prescription_cost,
       rank() OVER (PARTITION BY specialization ORDER BY count(appointment_id) DESC)::INTEGER
           AS specialty_rank
FROM {DOCTORS} LEFT JOIN contacts_made USING (doctor_id)
GROUP BY doctor_id, specialization, rating_avg
"""
