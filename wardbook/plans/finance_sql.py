"""DuckDB SQL queries for the revenue reports."""

from wardbook.plans.hospital_sql import (
    DEPARTMENTS,
    DOCTORS,
    PAYMENTS,
    first_row_per_key,
)

PAYMENT_SUMMARY = f"""
SELECT count(*) AS total_payments, sum(amount)::DECIMAL(20,2) AS total_revenue,
       avg(amount) AS avg_payment, min(payment_date) AS first_payment,
       max(payment_date) AS last_payment
FROM {PAYMENTS}
"""

MONTHLY_REVENUE = f"""
SELECT year(payment_date)::INTEGER AS year, month(payment_date)::INTEGER AS month,
       sum(amount)::DECIMAL(20,2) AS monthly_revenue, count(*) AS payment_count
FROM {PAYMENTS} GROUP BY 1, 2 ORDER BY 1, 2
"""

PAYMENT_METHOD_SUMMARY = f"""
SELECT method, count(*) AS count, sum(amount)::DECIMAL(20,2) AS total_amount,
       avg(amount) AS avg_amount
FROM {PAYMENTS} GROUP BY method ORDER BY count DESC, method
"""

PAYMENT_STATUS_SUMMARY = f"""
SELECT payment_status, count(*) AS count, sum(amount)::DECIMAL(20,2) AS total_amount,
       avg(amount) AS avg_amount
FROM {PAYMENTS} GROUP BY payment_status ORDER BY count DESC, payment_status
"""

MONTHLY_REVENUE_FILLED = f"""
WITH paid AS (SELECT date_trunc('month', payment_date) AS month, amount FROM {PAYMENTS}),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM paid)
SELECT last_day(month) AS month_end, coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount
FROM calendar LEFT JOIN paid USING (month) GROUP BY 1 ORDER BY 1
"""

REVENUE_SEASONALITY = f"""
SELECT month(month_end)::INTEGER AS month, count(*) AS years, avg(amount) AS avg_revenue
FROM ({MONTHLY_REVENUE_FILLED}) GROUP BY 1
"""

_REVENUE_SHARE_COLUMNS = """sum(p.amount)::DECIMAL(20,2) AS amount,
       100 * sum(p.amount)::DOUBLE / nullif(sum(sum(p.amount)) OVER (), 0) AS pct"""

REVENUE_BY_DEPARTMENT = f"""
SELECT department_name, {_REVENUE_SHARE_COLUMNS}
FROM {PAYMENTS} p JOIN {DEPARTMENTS} USING (department_id)
WHERE department_name IS NOT NULL GROUP BY department_name
"""

REVENUE_BY_SPECIALIZATION = f"""
SELECT specialization, {_REVENUE_SHARE_COLUMNS}
FROM {PAYMENTS} p
LEFT JOIN {first_row_per_key("record_id", "medical_records")} r USING (record_id)
LEFT JOIN {first_row_per_key("appointment_id", "appointments")} a USING (appointment_id)
JOIN {DOCTORS} d ON d.doctor_id = coalesce(r.doctor_id, a.doctor_id)
WHERE specialization IS NOT NULL GROUP BY specialization
"""
