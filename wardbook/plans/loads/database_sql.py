"""DuckDB SQL for the visit load report."""

from wardbook.plans.hospital_sql import DATED_VISITS, first_row_per_key

_FIRST_IN_BATCH = first_row_per_key(
    "batch_no, visit_id",
    DATED_VISITS,
    "patient_id IS NOT NULL AND visit_date IS NOT NULL",
)

VISIT_LOAD_REPORT = f"""
WITH known AS (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL),
kept AS (
    SELECT row_seq, patient_id NOT IN (FROM known) AS redrawn,
           CASE WHEN NOT EXISTS (FROM known) THEN 'rejected'
                WHEN row_seq > min(row_seq) OVER (PARTITION BY visit_id) THEN 'skipped'
                ELSE 'inserted' END AS outcome
    FROM {_FIRST_IN_BATCH})
SELECT 'visits' AS table_name, batch_no, count(*) AS rows_read,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome IS NULL) AS dropped,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'rejected') AS rejected, 0::BIGINT AS aborted,
       count(*) FILTER (outcome = 'inserted' AND redrawn) AS repaired
FROM visits LEFT JOIN kept USING (row_seq) GROUP BY batch_no
"""
