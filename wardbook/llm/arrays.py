"""Column expressions over per-document arrays, all of which run in subquadratic time."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a nested lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _descending_powers_of_two(values: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    powers = lit([1 << bit for bit in reversed(range(31))])
    bit_length = length(F.bin(size(values)))
    return F.slice(powers, -bit_length, bit_length)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_pass(acc: Column, step: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < step, x).otherwise(combine(get(acc, i - step), x)),
        )

    return let(
        values,
        lambda initial: aggregate(
            _descending_powers_of_two(initial), initial, scan_pass
        ),
    )


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""

    def search_step(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(_descending_powers_of_two(sorted_values), lit(0), search_step)


def matches(text: Column, pattern: str) -> Column:
    """Return the `start`, exclusive `end` and `value` of each leftmost regex match.

    Offsets are in code points. The pattern must not match the empty string. A null text has no
    matches.
    """

    def to_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, v: length(gap) + length(v))
        )
        return when(size(values) > 0, zip_with(values, ends, to_span)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of the text with its `replacement`. Spans must be sorted by `start`.

    Where spans overlap, all the text they cover is replaced by the first span's replacement.
    """

    def apply_replacements(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte-order mark so the decoder does not strip one that is part of the text.
            encoded = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), encoded), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(slice_text(start, span["start"]), span["replacement"])
            return when(span["start"] >= start, segment)

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    # UTF-32 is fixed-width, so a substring can be located without scanning the preceding text.
    replaced = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: apply_replacements(utf32, max_ends),
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
