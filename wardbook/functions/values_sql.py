"""DuckDB SQL versions of the parsing rules, used in the reference queries for testing jobs."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def category(text: str) -> str:
    return f"lower({trim(text)})"


def gender(text: str) -> str:
    return f"CASE lower({text}) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE lower({text}) END"


def number(text: str, sql_type: str = "DOUBLE") -> str:
    is_number = f"regexp_full_match({trim(text)}, '{_NUMBER_PATTERN}')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({trim(text)} AS {sql_type}) END"


def parse_decimal(text: str, precision: int = 10) -> str:
    return f"TRY_CAST({number(text, 'DECIMAL(18,2)')} AS DECIMAL({precision},2))"


def whole(text: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN {number(text)} % 1 = 0 THEN {number(text, sql_type)} END"


def time(text: str) -> str:
    is_timestamp = f"regexp_full_match({trim(text)}, '{_TIMESTAMP_PATTERN}') AND {trim(text)} >= '0001'"
    return f"CASE WHEN {is_timestamp} THEN TRY_CAST(left({trim(text)}, 19) AS TIMESTAMP) END"


def date(text: str) -> str:
    return f"CAST({time(text)} AS DATE)"


def boolean(text: str) -> str:
    return (
        f"CASE WHEN {category(text)} IN ('yes', 'true', '1') THEN true"
        f" WHEN {category(text)} IN ('no', 'false', '0') THEN false END"
    )
