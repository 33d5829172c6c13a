"""DuckDB SQL that fully recomputes the incrementally maintained tables."""

from wardbook.plans.hospital_sql import PAYMENTS, VALID_PAYMENTS

MONTHLY_REVENUE_BY_BATCH = f"""
WITH added AS (
    SELECT batch_no, strftime(payment_date, '%Y-%m') AS month, count(*) AS added_count,
           sum(amount)::DECIMAL(20,2) AS added_revenue
    FROM {PAYMENTS} GROUP BY 1, 2)
SELECT *, (sum(added_count) OVER so_far)::BIGINT AS payment_count,
       (sum(added_revenue) OVER so_far)::DECIMAL(20,2) AS monthly_revenue
FROM added WINDOW so_far AS (PARTITION BY month ORDER BY batch_no)
"""

CORRECTED_PAYMENTS = f"""
SELECT payment_id, row_seq, patient_id, method, amount, payment_date, payment_status,
       count(*) OVER copies AS versions,
       arg_min(payment_status, row_seq) OVER copies AS first_status
FROM {VALID_PAYMENTS}
WINDOW copies AS (PARTITION BY payment_id) QUALIFY row_seq = max(row_seq) OVER copies
"""
