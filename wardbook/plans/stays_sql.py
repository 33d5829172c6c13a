"""DuckDB SQL for patient turnover and readmissions."""

from wardbook.functions import values_sql as read

_STAYS_CTE = f"""
WITH latest AS (
    SELECT * FROM (
        SELECT *, {read.time("admitted_at")} AS began, {read.time("discharged_at")} AS discharged
        FROM admissions)
    WHERE admission_id IS NOT NULL AND patient_id IS NOT NULL AND department_id IS NOT NULL
      AND began <= coalesce(discharged, began)
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY row_seq DESC) = 1),
stays AS (
    SELECT *, row_number() OVER own AS turn,
           least(discharged, if(patient_id = 1, NULL, lead(began) OVER own)) AS ended
    FROM latest WHERE department_id IN (SELECT department_id FROM departments)
    WINDOW own AS (PARTITION BY patient_id ORDER BY began, admission_id))"""

DAILY_TURNOVER = f"""{_STAYS_CTE},
days AS (
    SELECT department_id, unnest(generate_series(
        min(began)::DATE, (SELECT max(coalesce(ended, began))::DATE FROM stays), INTERVAL 1 DAY
    ))::DATE AS day
    FROM stays GROUP BY department_id)
SELECT department_id, day, count(*) FILTER (began::DATE = day) AS admissions,
       count(*) FILTER (ended::DATE = day) AS discharges,
       count(*) FILTER (ended IS NULL OR ended::DATE > day) AS occupied_beds
FROM days JOIN stays USING (department_id)
WHERE began::DATE <= day
GROUP BY department_id, day
"""

STAY_LENGTHS = f"""{_STAYS_CTE},
numbered AS (
    SELECT *, sum(is_first::INTEGER) OVER (PARTITION BY patient_id ORDER BY turn) AS spell
    FROM (SELECT *, began IS DISTINCT FROM lag(ended) OVER (PARTITION BY patient_id ORDER BY turn)
                 AS is_first
          FROM stays WHERE patient_id <> 1)),
spells AS (
    SELECT arg_max(department_id, turn) AS department_id, min(began) AS came,
           arg_max_null(ended, turn) AS went, count(DISTINCT department_id) AS departments,
           lead(min(began)) OVER (PARTITION BY patient_id ORDER BY spell) AS came_back
    FROM numbered GROUP BY patient_id, spell)
SELECT department_id, count(*) AS spells, count(*) FILTER (departments > 1) AS transferred,
       avg(epoch(went) - epoch(came)) / 86400 AS avg_days,
       count(*) FILTER (came_back <= went + INTERVAL 720 HOUR) AS readmitted,
       100 * readmitted / count(*) AS readmitted_pct
FROM spells WHERE went IS NOT NULL GROUP BY department_id
"""
