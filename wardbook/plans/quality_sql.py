"""DuckDB SQL equivalents of the data quality checks, generated from the data model."""

from __future__ import annotations

from collections.abc import Iterable

from wardbook.functions import values_sql as read
from wardbook.model import (
    DOCTOR_DEPARTMENTS,
    FEEDS,
    ID_TYPE,
    SOURCE_SCHEMAS,
    TABLES,
    TIMESTAMP_TYPE,
    Field,
    Table,
)
from wardbook.plans.hospital_sql import PAYMENTS, first_row_per_key
from wardbook.plans.quality import CONTACT_TABLES, MAIN_TABLES


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({statement})" for statement in statements)


def _rows(table: Table) -> str:
    return (
        f"(SELECT * FROM contacts WHERE kind = '{table.kind}')"
        if table.kind
        else table.name
    )


def _typed_value_sql(field: Field) -> str:
    column = field.given_name
    if field.type.startswith("decimal"):
        return f"TRY_CAST({read.parse_decimal(column, 18)} AS {field.type})"
    parsers = {
        "int": read.whole,
        "date": read.date,
        TIMESTAMP_TYPE: read.time,
        "boolean": read.boolean,
    }
    return parsers.get(field.type, str)(column)


def _is_oversize_sql(field: Field) -> str:
    if field.type == ID_TYPE or not field.is_number:
        return "false"
    number = read.number(field.given_name)
    is_well_formed = (
        f"{number} = floor({number})"
        if field.type == "int"
        else f"{number} IS NOT NULL"
    )
    return f"coalesce({is_well_formed} AND {_typed_value_sql(field)} IS NULL, false)"


def _violated_rule_sql(field: Field) -> str:
    column = field.given_name
    value = _typed_value_sql(field)
    category = (
        read.gender(read.trim(column)) if field.synonyms else read.category(column)
    )
    checks = [
        ("oversize", True, _is_oversize_sql(field)),
        ("required", field.required, f"{value} IS NULL"),
        ("length", field.max_length, f"length({column}) > {field.max_length}"),
        ("range", field.minimum is not None, f"{value} < {field.minimum}"),
        ("range", field.maximum is not None, f"{value} > {field.maximum}"),
        ("listed", field.listed, f"{category} NOT IN {field.listed}"),
        (
            "phone",
            field.phone,
            f"NOT regexp_full_match({read.trim(column)}, '[0-9]{{11}}')",
        ),
    ]
    cases = " ".join(
        f"WHEN {condition} THEN '{rule}'"
        for rule, applies, condition in checks
        if applies
    )
    return f"CASE {cases} END"


COLUMN_NULL_PROFILE = _union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               100 * null_count / greatest(row_count, 1) AS null_pct FROM {name}"""
    for name in SOURCE_SCHEMAS
    for column in SOURCE_SCHEMAS[name]
)

TABLE_SHAPES = f"""
SELECT table_name, row_count, count(*)::INTEGER AS column_count
FROM ({COLUMN_NULL_PROFILE}) GROUP BY 1, 2
"""

NULL_PROFILE = f"""
SELECT table_name, row_count, sum(null_count)::BIGINT AS null_count, avg(null_pct) AS null_pct
FROM ({COLUMN_NULL_PROFILE}) GROUP BY 1, 2
"""

DUPLICATE_PROFILE = _union_all(
    f"""SELECT *, 100 * duplicated / greatest(row_count, 1) AS duplicate_pct FROM (
            SELECT '{name}' AS table_name, count(*) AS row_count,
                   count(*) - count(DISTINCT ({", ".join(SOURCE_SCHEMAS[name])})) AS duplicated
            FROM {name})""" for name in SOURCE_SCHEMAS
)

COERCION_PROFILE = _union_all(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
               count(*) - count({field.name}) AS nulls, count({_typed_value_sql(field)}) AS readable,
               count(*) FILTER ({_is_oversize_sql(field)}) AS oversize,
               count({field.name}) - readable - oversize AS unreadable FROM {table.name}"""
    for table in MAIN_TABLES
    for field in table.fields
    if field.type not in (ID_TYPE, "string")
)

DOMAIN_VIOLATIONS = _union_all(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, batch_no,
               {(read.gender if field.synonyms else read.category)(field.name)} AS bad_value,
               count(*) AS row_count, min(row_seq) AS first_row_seq
        FROM {table.name} WHERE bad_value IS NULL OR bad_value NOT IN {field.listed}
        GROUP BY 3, 4"""
    for table in MAIN_TABLES
    for field in table.fields
    if field.listed
)

PHONE_POLICY_COMPARISON = _union_all(
    f"""SELECT '{kind}s' AS table_name, count(*) AS row_count,
               count(*) FILTER (regexp_full_match({read.trim("entry")}, '[0-9]{{11}}')) AS valid,
               count(*) FILTER (len(regexp_extract_all(entry, '[0-9]')) >= 11) - valid
                   AS recoverable,
               row_count - valid - recoverable AS unusable
        FROM contacts WHERE kind = '{kind}'"""
    for kind in ("doctor_phone", "patient_phone")
)

COLUMN_RULE_VIOLATIONS = _union_all(
    f"""SELECT '{table.source}' AS table_name, row_seq, '{field.given_name}' AS column_name,
               {_violated_rule_sql(field)} AS rule FROM {_rows(table)} WHERE rule IS NOT NULL"""
    for table in (*MAIN_TABLES, *CONTACT_TABLES)
    for field in table.fields
)


def _build_duplicate_keys_sql(table: Table, key_name: str, key_exprs: list[str]) -> str:
    return f"""
        SELECT '{table.name}' AS table_name, '{key_name}' AS key_name, row_seq,
               min(row_seq) OVER same AS first_row_seq,
               min(batch_no) OVER same < batch_no AS earlier_batch
        FROM {table.name} WHERE {" AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs)}
        WINDOW same AS (PARTITION BY {", ".join(key_exprs)}) QUALIFY row_seq > first_row_seq"""


DUPLICATE_KEYS = _union_all(
    [
        *(
            _build_duplicate_keys_sql(t, "primary", list(t.key))
            for t in (*MAIN_TABLES, DOCTOR_DEPARTMENTS)
        ),
        *(
            _build_duplicate_keys_sql(
                table, name, [f"nullif({read.category(name)}, '')"]
            )
            for table in MAIN_TABLES
            for name in table.unique
        ),
    ]
)

ORPHAN_ROWS = _union_all(
    f"""SELECT '{table.kind or table.name}' AS child, row_seq, '{field.given_name}' AS column_name,
               {field.given_name} AS value
        FROM {_rows(table)} c
        ANTI JOIN {field.parent} p ON c.{field.given_name} = p.{TABLES[field.parent].key[0]}
        WHERE value IS NOT NULL"""
    for table in FEEDS.values()
    for field in table.foreign_keys
)

FOREIGN_KEY_AUDIT = _union_all(
    f"""SELECT '{table.kind or table.name}' AS child, '{field.given_name}' AS column_name,
               '{field.parent}' AS parent, count(*) AS row_count,
               count(*) - count(id) AS null_count,
               count(id) FILTER (known IS NULL) AS orphan_rows,
               count(DISTINCT id) FILTER (known IS NULL) AS orphan_keys
        FROM (SELECT {field.given_name} AS id FROM {_rows(table)})
        LEFT JOIN (SELECT DISTINCT {TABLES[field.parent].key[0]} AS known FROM {field.parent})
            ON id = known"""
    for table in FEEDS.values()
    for field in table.foreign_keys
)

PAYMENT_LINK_CONSISTENCY = _union_all(
    f"""SELECT payment_id, '{link}_{entity}' AS mismatch, p.{entity}_id AS payment_value,
               l.{entity}_id AS linked_value, amount
        FROM {PAYMENTS} p JOIN {first_row_per_key(f"{link}_id", table)} l USING ({link}_id)
        WHERE payment_value <> linked_value"""
    for link, table, entity in (
        ("appointment", "appointments", "patient"),
        ("record", "medical_records", "patient"),
        ("record", "medical_records", "department"),
    )
)
