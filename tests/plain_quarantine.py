"""Row-by-row reference implementation of the quarantine (no-repair) load, to verify the Spark job."""

from __future__ import annotations

import re

from tests import plain_rules as read
from wardbook.model import ID_TYPE, TABLES, TIMESTAMP_TYPE, Field


def _parse_field(raw_value: object, field: Field) -> object:
    if raw_value is None or field.type == ID_TYPE:
        return raw_value
    if field.rounded:
        hours = read.number(raw_value)
        return hours and read.whole(
            str(min(round(hours), -1) if hours < 0 else round(hours))
        )
    if field.type.startswith("decimal"):
        return read.parse_decimal(raw_value, int(re.search(r"\d+", field.type)[0]))
    if field.type != "string":
        parsers = {
            "int": read.whole,
            "date": read.day,
            TIMESTAMP_TYPE: read.time,
            "boolean": read.boolean,
        }
        return parsers[field.type](raw_value)
    if field.listed:
        return dict(field.synonyms).get(
            read.category(raw_value), read.category(raw_value)
        )
    text = read.trim(raw_value) if field.trim else raw_value
    return None if field.blank_is_null and not text else text


def _find_violation(
    value: object, field: Field, accepted_keys: dict[str, set]
) -> str | None:
    if value is None:
        return "required" if field.required else None
    if field.is_number and value == read.OVERSIZE:
        return "oversize"
    low, high = field.minimum, field.maximum or value
    violations = {
        "length": field.max_length and len(value) > field.max_length,
        "listed": field.listed and value not in field.listed,
        "phone": field.phone and not re.fullmatch("[0-9]{11}", value),
        "range": low is not None and not low <= value <= high,
        "orphan": field.parent and (value,) not in accepted_keys[field.parent],
    }
    return next((rule for rule, violated in violations.items() if violated), None)


def reference_validation_results(source_tables: dict[str, list[dict]]) -> list[tuple]:
    """Return `(table name, row_seq, accepted, rejection reasons)` for every source row."""
    accepted_keys = {name: set() for name in TABLES}
    results = []
    for name, table in TABLES.items():
        for row in (
            row for row in source_tables[table.source] if row.get("kind") == table.kind
        ):
            values = {
                field.name: _parse_field(row[field.given_name], field)
                for field in table.fields
            }
            reasons = {
                _find_violation(values[f.name], f, accepted_keys) for f in table.fields
            } - {None}
            normalized = {
                c: read.category(v) if isinstance(v, str) else v
                for c, v in values.items()
            }
            unique_keys = {
                tuple(normalized[c] for c in table.key),
                *(normalized[c] for c in table.unique),
            }
            if not reasons and unique_keys & accepted_keys[name]:
                reasons = {"duplicate"}
            if not reasons:
                accepted_keys[name] |= unique_keys - {None}
            results.append(
                (name, row["row_seq"], not reasons, ",".join(sorted(reasons)))
            )
    return results
