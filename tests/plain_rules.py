"""Pure-Python reference parsing rules, implemented independently of the library to verify it."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

OVERSIZE = "oversize"

_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def trim(text: str | None) -> str | None:
    return text and text.strip(_WHITESPACE)


def category(text: str | None) -> str | None:
    return text and trim(text).lower()


def number(text: str | None) -> Fraction | None:
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trim(text) or "", re.ASCII
    )
    return Fraction(Decimal(trim(text))) if is_number else None


def whole(text: str | None, bits: int = 32) -> int | str | None:
    value = number(text)
    if value is None or value.denominator != 1:
        return None
    return int(value) if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else OVERSIZE


def parse_decimal(text: str | None, precision: int = 10) -> Decimal | str | None:
    value = number(text)
    if value is None:
        return None
    cents = int(abs(value) * 100 + Fraction(1, 2)) * (-1 if value < 0 else 1)
    return Decimal(cents).scaleb(-2) if abs(cents) < 10**precision else OVERSIZE


def time(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?"
    if not re.fullmatch(pattern, trim(text) or "", re.ASCII):
        return None
    try:
        return datetime.fromisoformat(trim(text)[:19])
    except ValueError:
        return None


def day(text: str | None) -> date | None:
    return time(text) and time(text).date()


def boolean(text: str | None) -> bool | None:
    literals = {
        "yes": True,
        "true": True,
        "1": True,
        "no": False,
        "false": False,
        "0": False,
    }
    return literals.get(category(text))


def reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Reserve and return `name`, appending the smallest unused numeric suffix on a collision."""
    candidates = (f"{name}_{k}" if k else name for k in range(len(used_names) + 1))
    unique_name = next(
        candidate for candidate in candidates if candidate not in used_names
    )
    used_names.add(unique_name)
    return unique_name
