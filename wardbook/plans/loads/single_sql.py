"""DuckDB SQL versions of the loads that use no randomness and do not depend on batch boundaries."""

from wardbook import model
from wardbook.functions import values_sql as read


def _build_outcomes_sql(
    table: model.Table, validation_sql: str, duplicate_outcome: str
) -> str:
    """Build SQL that reports each row's `refusal`, or else marks the first row per key inserted."""
    select_list = ", ".join(
        f"if(outcome = 'inserted', {c}, NULL) AS {c}" for c in table.columns
    )
    return f"""
    SELECT row_seq, outcome, {select_list} FROM (
        SELECT *, coalesce(refusal, if(row_seq = min(row_seq) OVER same, 'inserted', '{duplicate_outcome}'))
            AS outcome
        FROM ({validation_sql}) WINDOW same AS (PARTITION BY {table.key[0]}, refusal))"""


def _build_person_outcomes_sql(
    table: model.Table,
    gender_expr: str,
    integer_columns: list[str],
    decimal_precisions: dict,
    reject_condition: str,
) -> str:
    cast_exprs = {name: read.whole(name) for name in integer_columns}
    cast_exprs |= {
        name: read.parse_decimal(name, precision)
        for name, precision in decimal_precisions.items()
    }
    parse_checks = {
        name: f"{read.number(name)} = floor({read.number(name)})"
        for name in integer_columns
    }
    parse_checks |= {
        name: f"{read.number(name)} IS NOT NULL" for name in decimal_precisions
    }
    validation_sql = f"""
        SELECT *, CASE WHEN bool_or(coalesce(gender, '') NOT IN ('male', 'female'))
                            OVER (PARTITION BY batch_no) THEN 'aborted'
                       WHEN {table.key[0]} IS NULL OR oversize OR {reject_condition} THEN 'rejected'
                  END AS refusal
        FROM (SELECT * REPLACE ({gender_expr} AS gender,
                                {", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())}),
                     {" OR ".join(f"{parse_checks[c]} AND {cast_exprs[c]} IS NULL" for c in cast_exprs)} AS oversize
              FROM {table.name})"""
    return _build_outcomes_sql(table, validation_sql, "rejected")


def _unknown(column: str, parent_table: str) -> str:
    parent_keys_sql = f"SELECT {column} FROM {parent_table} WHERE {column} IS NOT NULL"
    return f"({column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql}))"


DOCTOR_OUTCOMES = _build_person_outcomes_sql(
    model.DOCTORS,
    read.category("gender"),
    ["age", "graduation_year", "hire_year", "years_of_experience"],
    {"rating_avg": 3, "salary": 10},
    "false",
)

PATIENT_OUTCOMES = _build_person_outcomes_sql(
    model.PATIENTS,
    read.gender("gender"),
    ["age", "visits_count"],
    {"height_cm": 5, "weight_kg": 5},
    """(length(first_name) <= 50 AND length(last_name) <= 50 AND age BETWEEN 0 AND 120
        AND visits_count >= 0) IS NOT TRUE
       OR height_cm <= 0 OR weight_kg <= 0 OR length(country) > 50 OR length(city) > 50""",
)

APPOINTMENT_OUTCOMES = _build_outcomes_sql(
    model.APPOINTMENTS,
    f"""
    SELECT *, CASE WHEN appointment_id IS NULL OR doctor_id IS NULL OR patient_id IS NULL
                        OR appointment_date IS NULL THEN 'missing'
                   WHEN length(notes) > 255 THEN 'too_long'
                   WHEN {_unknown("doctor_id", "doctors")} OR {_unknown("patient_id", "patients")}
                        THEN 'orphan' END AS refusal
    FROM (SELECT * REPLACE ({read.time("appointment_date")} AS appointment_date)
          FROM appointments)""",
    "duplicate",
)

QUARANTINED_RECORDS = f"""
WITH typed AS (
    SELECT *, {read.parse_decimal("prescription_cost")} AS cost,
           {read.number("prescription_cost")} IS NOT NULL AS has_cost
    FROM medical_records),
judged AS (
    SELECT row_seq, record_id, concat_ws(',',
        if(length({read.trim("diagnosis")}) > 255, 'length', NULL),
        if({read.category("severity_level")} NOT IN ('low', 'moderate', 'high', 'critical'),
           'listed', NULL),
        if({_unknown("patient_id", "patients")} OR {_unknown("doctor_id", "doctors")}
           OR {_unknown("department_id", "departments")}, 'orphan', NULL),
        if(has_cost AND cost IS NULL, 'oversize', NULL),
        if(cost < 0, 'range', NULL),
        if(record_id IS NULL OR patient_id IS NULL OR doctor_id IS NULL OR department_id IS NULL
           OR diagnosis IS NULL OR severity_level IS NULL OR NOT has_cost
           OR {read.date("record_date")} IS NULL, 'required', NULL)) AS faults
    FROM typed),
decided AS (
    SELECT *, if(faults = '' AND row_seq > min(row_seq) OVER (PARTITION BY record_id, faults),
                 'duplicate', faults) AS reasons
    FROM judged)
SELECT row_seq, record_id, reasons = '' AS accepted, reasons FROM decided
"""
