"""Column expressions for cleaning strings, parsing typed values and truncating dates to periods.

Unparseable values become null and never raise, with or without ANSI mode. Spark's casts are too
permissive on their own (they accept `NaN`, `1d`, `2023-1` and non-ASCII digits), so each value is
validated against a regex first. Common formats take a fast path that skips the full regex.

Dates and timestamps are timezone-naive, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    substring_index,
    timestamp_add,
    timestamp_diff,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)

from wardbook.model import TIMESTAMP_TYPE, Field

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_SIMPLE_INTEGER_PATTERN = r"\A[0-9]++(?:\.0)?\z"
_SIMPLE_NUMBER_PATTERN = r"\A[0-9]++\.?[0-9]*+\z"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING_PATTERN}\z"
_SIMPLE_TIMESTAMP_PATTERN = r"\A[12]\d\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_TIMESTAMP_PATTERN = rf"\A{_PADDING_PATTERN}(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?)?{_PADDING_PATTERN}\z"

# Accepted boolean strings, after trimming and lowercasing.
TRUE_VALUES = ("yes", "true", "1")
FALSE_VALUES = ("no", "false", "0")

# All characters with the Unicode White_Space property. Spark's `trim` only strips ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

PHONE_DIGITS = 11

TIME_GRAINS = ("day", "week", "month", "quarter", "year")

SECONDS_PER_DAY = 24 * 60 * 60


def quoted(name: str) -> str:
    """Quote a column or table name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def numeric_array_literal(numbers: Iterable[float], sql_type: str) -> Column:
    """Build a constant array from one string literal, so large arrays stay cheap to plan."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{sql_type}>")


def all_not_null(cols: Iterable[Column | str]) -> Column:
    """Return true if all the columns are non-null."""
    return reduce(and_, map(isnotnull, cols))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. Unlike `/`, which casts to double, this is exact for any bigint."""
    return call_function("div", dividend, lit(divisor))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalized(
    text: Column,
    strip: bool = True,
    lower: bool = True,
    synonyms: Mapping[str, str] | None = None,
) -> Column:
    """Trim and lowercase the text, then map synonyms. Unmapped values pass through."""
    if strip:
        text = trim_whitespace(text)
    if lower:
        text = F.lower(text)
    value = text
    for synonym, canonical in (synonyms or {}).items():
        value = when(text == synonym, canonical).otherwise(value)
    return value


def is_phone(text: Column) -> Column:
    """Return true if the text is exactly 11 ASCII digits."""
    return text.rlike(rf"\A[0-9]{{{PHONE_DIGITS}}}\z")


def extract_phone_digits(text: Column | str) -> Column:
    """Return the last 11 ASCII digits, ignoring other characters, or null if there are fewer."""
    digits = regexp_replace(text, "[^0-9]+", "")
    last_digits = substring(digits, -PHONE_DIGITS, PHONE_DIGITS)
    return when(length(digits) >= PHONE_DIGITS, last_digits)


def is_number(text: Column) -> Column:
    """Return true for ASCII digits with an optional sign, decimal point, exponent and padding."""
    return text.rlike(_NUMBER_PATTERN)


def _is_integral(text: Column) -> Column:
    """Return true if a numeric string has no non-zero fractional digits, given its exponent.

    This inspects the digits directly, since any cast would round away a very small fraction.
    """
    mantissa = regexp_extract(text, "[0-9.]+", 0)
    exponent = concat(regexp_extract(text, "[eE]([+-]?[0-9]+)", 1), lit(".0")).cast(
        "double"
    )
    last_nonzero_pos = length(rtrim(replace(mantissa, lit(".")), lit("0")))
    decimal_point_pos = length(substring_index(mantissa, ".", 1)) + exponent
    return last_nonzero_pos <= greatest(decimal_point_pos, lit(0))


def _sanitize_for_cast(text: Column) -> Column:
    """A number trimmed, and `0` if it vanishes: `1e-999999999` would overflow a decimal cast."""
    trimmed = trim_whitespace(text)
    return when(trimmed.cast("double") == 0, "0").otherwise(trimmed)


def parse_double(text: Column) -> Column:
    """Parse a numeric string as a double, with no range check."""
    return when(is_number(text), trim_whitespace(text).cast("double"))


def parse_decimal(text: Column, sql_type: str) -> Column:
    """Parse a decimal, rounding half away from zero to the type's scale; null on overflow."""
    validated = when(text.rlike(_SIMPLE_NUMBER_PATTERN), text).when(
        is_number(text), _sanitize_for_cast(text)
    )
    return validated.try_cast(sql_type)


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse an integer, accepting forms like `12.0` and `1e3`; null if fractional or too large."""
    fast_path = when(
        text.rlike(_SIMPLE_INTEGER_PATTERN),
        substring_index(text, ".", 1).try_cast(sql_type),
    )
    via_decimal = _sanitize_for_cast(text).try_cast("decimal(20,0)").try_cast(sql_type)
    return fast_path.when(is_number(text) & _is_integral(text), via_decimal)


def parse_rounded_integer(text: Column, sql_type: str) -> Column:
    """Parse a number and round half to even. Negatives stay negative, so `-0.2` becomes -1."""
    rounded = bround(parse_decimal(text, "decimal(38,27)"))
    upper_bound = when(floor(parse_double(text)) == -1, -1)
    return least(rounded, upper_bound).try_cast(sql_type)


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse a numeric string as the given decimal, floating-point or integer type."""
    if sql_type.startswith("decimal"):
        return parse_decimal(text, sql_type)
    if sql_type in ("double", "float"):
        return parse_double(text).cast(sql_type)
    return parse_integer(text, sql_type)


def parse_temporal(text: Column, sql_type: str, formats: Sequence[str] = ()) -> Column:
    """Parse a valid `yyyy-MM-dd` with an optional time as a date or a second-precision timestamp.

    `formats` lists fallback datetime patterns, tried in order on the trimmed text.
    """
    timestamp = (
        when(text.rlike(_SIMPLE_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_TIMESTAMP_PATTERN), substring(trim_whitespace(text), 1, 19))
        .try_cast(TIMESTAMP_TYPE)
    )
    if formats:
        timestamp = coalesce(
            timestamp, *(_parse_with_format(text, pattern) for pattern in formats)
        )
    return timestamp if sql_type == TIMESTAMP_TYPE else timestamp.cast(sql_type)


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse with `pattern` as UTC to avoid daylight-saving gaps in the session time zone."""
    instant = try_to_timestamp(
        concat(trim_whitespace(text), lit(" Z")), lit(pattern + " X")
    )
    return timestamp_add(
        "SECOND", unix_seconds(instant), lit("1970-01-01").cast(TIMESTAMP_TYPE)
    )


def parse_boolean(text: Column) -> Column:
    """Parse a boolean string, ignoring case; null if unrecognized."""
    token = normalized(text)
    return when(token.isin(*TRUE_VALUES), True).when(token.isin(*FALSE_VALUES), False)


@cache
def read_field(field: Field) -> Column:
    """Clean a data model field and parse it to its declared type, without checking constraints."""
    text = col(field.name).cast("string")
    if field.rounded:
        return parse_rounded_integer(text, field.type)
    if field.is_number:
        return parse_number(text, field.type)
    if field.type in ("date", TIMESTAMP_TYPE):
        return parse_temporal(text, field.type)
    if field.type == "boolean":
        return parse_boolean(text)
    value = normalized(text, field.trim, bool(field.listed), dict(field.synonyms))
    if field.listed:
        return when(text.isin(*field.listed), text).otherwise(value)
    return nullif(value, lit("")) if field.blank_is_null else value


def is_numeric_overflow(text: Column, value: Column, field: Field) -> Column:
    """Return true if `text` is a valid number whose parsed `value` is null due to overflow."""
    is_well_formed = is_number(text)
    if not (field.rounded or field.type.startswith("decimal")):
        is_well_formed &= _is_integral(text)
    return coalesce(value.isNull() & is_well_formed, lit(False))


def period_start(timestamp: Column, grain: str) -> Column:
    """Truncate a date or timestamp to the first day of its period. Weeks start on Monday."""
    if grain not in TIME_GRAINS:
        raise ValueError(
            f"grain must be one of {', '.join(TIME_GRAINS)}, not {grain!r}"
        )
    day = timestamp.cast("date")
    return day if grain == "day" else trunc(day, grain)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to seconds since the Unix epoch."""
    return timestamp_diff("SECOND", lit("1970-01-01").cast(TIMESTAMP_TYPE), timestamp)


def month_key(timestamp: Column) -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)
