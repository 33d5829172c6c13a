"""Tests for parsing and cleaning scalar values. The malformed strings are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import messy_data
from tests import plain_rules as plain
from tests.compare import assert_rows
from wardbook.errors import MissingColumnsError
from wardbook.functions import values
from wardbook.model import DEPARTMENTS, MONEY_TYPE, PAYMENTS, TIMESTAMP_TYPE, Field
from wardbook.operators import clean
from wardbook.operators.clean import conform_columns
from wardbook.sources.catalog import literal

NUMBER_STRINGS = st.one_of(
    st.from_regex(r"\A ?[+-]?[0159]{0,12}\.?[0459]{0,22}([eE][+-]?[0-3]{1,2})?\n?\Z"),
    st.text("0123456789+-.eE ,d ", max_size=5),
)
TIMESTAMP_STRINGS = st.from_regex(
    r"\A[02]0[02][034]-[01][0-3]-[0-3][0189]([ T][02][034]:[056]0:[056]0(\.9+)?)?\Z"
)
BOUNDARY_VALUES = [
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807.0",
        "9223372036854775808",
    ),
    *(
        "0e999",
        "1e-400",
        "1e400",
        "120e-1",
        "121e-1",
        "0" * 60 + "1",
        "1." + "0" * 60 + "1",
    ),
]
few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate_expressions(frame, texts, *expressions):
    rows = (
        frame("t string", [(text,) for text in texts])
        .select("t", *expressions)
        .collect()
    )
    return [tuple(row) for row in rows]


@few_examples
@given(st.lists(NUMBER_STRINGS, min_size=60, max_size=60))
@example(messy_data.EDGE_CASE_NUMBERS + BOUNDARY_VALUES)
def test_number_parsing_matches_python_reference(frame, texts):
    expressions = []
    for sql_type in ("int", "bigint", MONEY_TYPE):
        value = values.parse_number(col("t"), sql_type)
        expressions += [
            value,
            values.is_numeric_overflow(col("t"), value, Field("t", sql_type)),
        ]
    for text, *results in evaluate_expressions(frame, texts, *expressions):
        actual = [
            plain.OVERSIZE if overflow else v
            for v, overflow in zip(results[::2], results[1::2])
        ]
        assert actual == [
            plain.whole(text),
            plain.whole(text, 64),
            plain.parse_decimal(text),
        ], text


@few_examples
@given(st.lists(TIMESTAMP_STRINGS, min_size=60, max_size=60))
@example(
    [
        *messy_data.EDGE_CASE_TIMESTAMPS,
        "0001-01-01",
        "9999-12-31 23:59:59",
        "1582-10-10",
        "2023-01-05T",
    ]
)
def test_temporal_parsing_matches_python_reference(frame, texts):
    expressions = (
        values.parse_temporal(col("t"), sql_type).cast("string")
        for sql_type in (TIMESTAMP_TYPE, "date")
    )
    for text, timestamp, day in evaluate_expressions(frame, texts, *expressions):
        assert (str(timestamp), str(day)) == (
            str(plain.time(text)),
            str(plain.day(text)),
        ), text


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_exponents_do_not_raise_or_hang(frame, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    texts = ["1e-999999999", "1e999999999", "1e-99999999999", "9" * 20_000]
    expressions = (
        values.parse_number(col("t"), sql_type) for sql_type in (MONEY_TYPE, "int")
    )
    results = evaluate_expressions(frame, texts, *expressions)
    assert [row[1:] for row in results] == [
        (0, None),
        (None, None),
        (0, None),
        (None, None),
    ]


def test_parse_rounded_integer_rounds_half_to_even_and_keeps_negative_sign(frame):
    texts = ["2.5", "3.5", "2.51", "-0", "-0.2", "1e15", "-1e15"]
    results = evaluate_expressions(
        frame, texts, values.parse_rounded_integer(col("t"), "int")
    )
    assert [hours for _, hours in results] == [2, 4, 3, 0, -1, None, None]


def test_trim_removes_only_unicode_whitespace(frame):
    texts = [
        f"{c}a b{c}"
        for c in map(chr, [*range(1, 256), *range(0x1FFF, 0x2061), 0x3000, 0xFEFF])
    ]
    assert all(
        plain.trim(text) == actual
        for text, actual in evaluate_expressions(
            frame, texts, values.trim_whitespace("t")
        )
    )


def test_literals_round_trip_through_sql_parser(spark):
    texts = [
        *filter(None, messy_data.EDGE_CASE_TEXTS),
        "it's",
        "${env:HOME}",
        "\\u0041",
        "\x00​",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_coercion_ignores_missing_columns_and_accepts_custom_formats(frame):
    df = frame(
        "n string, t string, b string",
        [("1e3", "12/03/2023 02:30", " No"), ("x", "x", "x")],
    )
    df = clean.coerce_numeric(df, {"n": "double", "absent": "int"})
    df = clean.coerce_boolean(
        clean.coerce_temporal(df, {"t": TIMESTAMP_TYPE}, ["dd/MM/yyyy HH:mm"]), "b"
    )
    expected = [(1000.0, datetime(2023, 3, 12, 2, 30), False, "2023-03"), (None,) * 4]
    assert_rows(clean.with_month_key(df, "t"), expected)


def test_normalize_text_maps_synonyms_and_keeps_unmapped_values(frame):
    df = frame(
        "row_seq long, g string",
        [(1, " M"), (2, "Female"), (3, "U"), (4, None), (5, "u")],
    )
    df = clean.normalize_text(df, ["g"], synonyms={"m": "male"})
    assert_rows(
        clean.filter_valid(df, {"g": ["male", "female"]}, {"row_seq": 2}),
        [(2, "female")],
    )
    assert_rows(
        clean.find_domain_violations(df, "g", ["male", "female"]),
        [("u", 2, 3), (None, 1, 4)],
    )
    assert_rows(
        clean.filter_by_selection(df, {"g": "male", "row_seq": "All"}), [(1, "male")]
    )


def test_strict_and_lenient_phone_policies(frame):
    phones_df = frame(
        "p string", [("01234567890\n",), ("+2 0123-456-7890",), ("12345",), ("٠" * 11,)]
    )
    assert_rows(clean.filter_valid_phones(phones_df, "p"), [("01234567890",)])
    assert_rows(
        clean.clean_phones(phones_df, "p"), [("01234567890",)] * 2 + [(None,)] * 2
    )


def test_columns_are_matched_by_name(frame):
    df = frame("extra int, b int, old int", [(0, 2, 1)])
    assert_rows(conform_columns(df, ["a", "b"], ["c"], {"old": "a"}), [(1, 2, None)])


def test_defaults_apply_only_to_missing_columns(frame):
    base_schema = "row_seq long, department_id string, department_name string, department_code string"
    df = frame(
        f"{base_schema}, max_capacity string, num_staff string, emergency_support string",
        [(1, "7", "A", "a", "x", "2", None)],
    )
    conformed_df = clean.conform_to_table(df, DEPARTMENTS, datetime(2025, 1, 1))
    assert_rows(conformed_df, [(1, 7, "A", "a", None, 0, "x", "2", None, None)])


def test_missing_columns_error_lists_all_missing_required_columns(frame):
    df = frame("row_seq long, payment_id long, method string")
    with pytest.raises(MissingColumnsError) as exc_info:
        clean.conform_to_table(df, PAYMENTS, datetime(2025, 1, 1))
    assert exc_info.value.columns == ["patient_id", "amount", "payment_status"]


def test_coercion_accepts_already_typed_columns(frame):
    df = frame(
        f"amount {MONEY_TYPE}, payment_date date", [(Decimal("1.50"), date(2023, 1, 2))]
    )
    assert_rows(
        clean.coerce_table_columns(df, PAYMENTS),
        [(Decimal("1.50"), datetime(2023, 1, 2))],
    )
