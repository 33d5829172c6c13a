"""DuckDB SQL for the clean views, defined as subqueries for reuse in other queries."""

from __future__ import annotations

from wardbook.functions import values_sql as read


def first_row_per_key(key: str, rows: str, condition: str = "true") -> str:
    """Builds a subquery that keeps the first row matching `condition` for each fully non-null key."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    return f"""(
        SELECT * FROM {rows} WHERE {key_not_null} AND {condition}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_seq) = 1)"""


DOCTORS = f"""(
    SELECT * REPLACE ({read.whole("age")} AS age, {read.parse_decimal("salary")} AS salary,
                      {read.whole("years_of_experience")} AS years_of_experience,
                      {read.parse_decimal("rating_avg", 3)} AS rating_avg)
    FROM {first_row_per_key("doctor_id", "doctors")})"""

PATIENTS = f"""(
    SELECT * REPLACE ({read.gender("gender")} AS gender, {read.whole("age")} AS age,
                      {read.parse_decimal("height_cm", 5)} AS height_cm,
                      {read.parse_decimal("weight_kg", 5)} AS weight_kg,
                      {read.whole("visits_count")} AS visits_count)
    FROM {first_row_per_key("patient_id", "patients")})"""

DEPARTMENTS = f"""(
    SELECT * REPLACE ({read.whole("current_occupancy")} AS current_occupancy,
                      {read.whole("max_capacity")} AS max_capacity,
                      {read.whole("num_staff")} AS num_staff,
                      {read.boolean("emergency_support")} AS emergency_support)
    FROM {first_row_per_key("department_id", "departments")})"""

VALID_PAYMENTS = f"""(
    SELECT * FROM (
        SELECT * REPLACE ({read.category("method")} AS method, {read.parse_decimal("amount")} AS amount,
                          {read.time("payment_date")} AS payment_date,
                          {read.category("payment_status")} AS payment_status,
                          nullif({read.trim("transaction_id")}, '') AS transaction_id)
        FROM payments)
    WHERE payment_id IS NOT NULL AND patient_id IS NOT NULL
      AND payment_date IS NOT NULL AND amount >= 0
      AND method IN ('cash', 'credit_card', 'debit_card', 'insurance', 'online')
      AND payment_status IN ('pending', 'completed', 'failed', 'refunded'))"""

PAYMENTS = first_row_per_key("payment_id", VALID_PAYMENTS)

DATED_VISITS = (
    f"(SELECT * REPLACE ({read.date('visit_date')} AS visit_date) FROM visits)"
)

VISITS = first_row_per_key(
    "visit_id", DATED_VISITS, "patient_id IS NOT NULL AND visit_date IS NOT NULL"
)

APPOINTMENTS = first_row_per_key(
    "appointment_id",
    f"(SELECT * REPLACE ({read.time('appointment_date')} AS appointment_date) FROM appointments)",
    "doctor_id IS NOT NULL AND patient_id IS NOT NULL AND appointment_date IS NOT NULL",
)

TYPED_RECORDS = f"""(
    SELECT * REPLACE ({read.category("severity_level")} AS severity_level,
                      {read.parse_decimal("prescription_cost")} AS prescription_cost,
                      {read.date("record_date")} AS record_date)
    FROM medical_records)"""

RECORDS = first_row_per_key(
    "record_id",
    TYPED_RECORDS,
    "patient_id IS NOT NULL AND doctor_id IS NOT NULL AND department_id IS NOT NULL"
    " AND record_date IS NOT NULL",
)

DISEASE_LINKS = """(
    SELECT * FROM chronic_diseases WHERE patient_id IS NOT NULL AND disease_name IS NOT NULL)"""
