"""DuckDB batch queries that compute the final results of the payment streaming jobs."""

from wardbook.plans.hospital_sql import APPOINTMENTS, PAYMENTS

INGESTED_PAYMENTS = f"""
SELECT payment_id, row_seq, patient_id,
       CASE WHEN department_id IN (SELECT department_id FROM departments) THEN department_id END
           AS department_id,
       method, amount, payment_date, payment_status, transaction_id
FROM {PAYMENTS}
"""

FINANCE_KPIS = f"""
SELECT strftime(payment_date, '%Y-%m') AS month, method, count(*) AS payments,
       sum(amount)::DECIMAL(20,2) AS revenue, avg(amount) AS avg_transaction,
       100 * count(*) FILTER (payment_status = 'completed') / count(*) AS completed_pct
FROM {PAYMENTS} GROUP BY 1, 2
"""

APPOINTMENT_SETTLEMENT = f"""
SELECT a.appointment_id, appointment_date, count(payment_id) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS paid, min(payment_date) AS first_paid_at
FROM {APPOINTMENTS} a
LEFT JOIN (SELECT * FROM {PAYMENTS} WHERE payment_status = 'completed') USING (appointment_id)
GROUP BY 1, 2
"""
