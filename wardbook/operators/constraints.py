"""The rules that a database would enforce on insert, as checks over whole frames.

A cell can break one of these rules; the first that applies names its fault.

    oversize    a number too large for its type
    required    a required value that is null or unreadable
    length      text over its maximum
    range       a number outside its bounds
    listed      a category that is not among its allowed values
    phone       not exactly eleven digits

A row can also be an `orphan`, whose reference has no parent, or a `duplicate` of a key.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    min_by,
    nullif,
    posexplode,
    struct,
    when,
)

from wardbook.functions.values import (
    all_not_null,
    is_numeric_overflow,
    is_phone,
    normalized,
)
from wardbook.model import ID_TYPE, ROW_SEQ, Field, Table
from wardbook.operators.clean import coerce_table_columns, with_columns_once
from wardbook.operators.conflicts import CONFLICT_KEY, find_sequential_conflicts
from wardbook.operators.dedup import IS_STORED, Key, alias_key_columns
from wardbook.operators.joins import (
    split_join_candidates,
    find_hot_keys,
    salted_join,
    sparse_join,
    spread_join,
)
from wardbook.operators.keys import find_orphans, repaired
from wardbook.sources.scratch import materialize

RAW_VALUES = "delivered"
VIOLATIONS = "faults"


def with_raw_values(df: DataFrame, table: Table) -> DataFrame:
    """Types the table's columns, and keeps them as they came in the struct `delivered`."""
    kept = df.withColumn(RAW_VALUES, struct(*table.columns))
    return coerce_table_columns(kept, table, tested=table.columns)


def in_range(field: Field) -> Column:
    """True if the typed column is within the field's bounds."""
    value, is_within = col(field.name), lit(True)
    if field.minimum is not None:
        is_within &= value >= lit(field.minimum)
    if field.maximum is not None:
        is_within &= value <= lit(field.maximum)
    return is_within


@cache
def broken_rule(field: Field) -> Column | None:
    """Over the result of `with_delivered`, the rule that a cell breaks, else null.

    A field that has no rule to break gives `None`.
    """
    value, tests = col(field.name), {}
    if field.is_number and field.type != ID_TYPE:
        tests["oversize"] = is_numeric_overflow(
            col(RAW_VALUES)[field.name], value, field
        )
    if field.required:
        tests["required"] = value.isNull()
    if field.max_length is not None:
        tests["length"] = length(value) > field.max_length
    if field.minimum is not None or field.maximum is not None:
        tests["range"] = ~in_range(field)
    if field.listed:
        tests["listed"] = ~value.isin(*field.listed)
    if field.phone:
        tests["phone"] = ~is_phone(value)
    return (
        coalesce(*(when(test, rule) for rule, test in tests.items())) if tests else None
    )


def with_violations(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Adds `faults`: `column:rule` for every bad cell, joined by commas; empty for a sound row."""
    fields = [field for field in fields if broken_rule(field) is not None]
    rules = {f"_{field.name}_rule": broken_rule(field) for field in fields}
    faults = (concat(lit(f"{field.name}:"), rule) for field, rule in zip(fields, rules))
    return (
        with_columns_once(df, rules)
        .withColumn(VIOLATIONS, concat_ws(",", *faults))
        .drop(*rules)
    )


def check_cells(
    df: DataFrame,
    table: Table,
    order: str = ROW_SEQ,
    rules: Collection[str] | None = None,
) -> DataFrame:
    """One row of `order`, `column_name` and `rule` for each cell that breaks a rule.

    Free text is judged as it was delivered; categories and phones are trimmed first.
    """
    as_given = [
        replace(f, trim=bool(f.listed or f.phone), blank_is_null=False)
        for f in table.fields
    ]
    checked = [field for field in as_given if broken_rule(field) is not None]
    column_name = lit([field.given_name for field in checked])[col("i")]
    return (
        with_raw_values(df, replace(table, fields=tuple(as_given)))
        .select(order, posexplode(array(*map(broken_rule, checked))).alias("i", "rule"))
        .filter(col("rule").isNotNull() if rules is None else col("rule").isin(*rules))
        .select(order, column_name.alias("column_name"), "rule")
    )


def check_not_null(df: DataFrame, table: Table, order: str = ROW_SEQ) -> DataFrame:
    """The required cells that are null or unreadable."""
    return check_cells(df, table, order, ["required"])


def check_rules(df: DataFrame, table: Table, order: str = ROW_SEQ) -> DataFrame:
    """The cells outside their range, list or pattern. Null passes."""
    return check_cells(df, table, order, ["range", "listed", "phone"])


def check_type_bounds(df: DataFrame, table: Table, order: str = ROW_SEQ) -> DataFrame:
    """The cells that are too long or too large for their column."""
    return check_cells(df, table, order, ["length", "oversize"])


def unique_keys(table: Table) -> list[list[Column]]:
    """The primary key and then each unique column, in the form in which they are compared."""

    def compared(name: str) -> Column:
        return normalized(col(name)) if table[name].type == "string" else col(name)

    keys = [table.key, *([name] for name in table.unique)]
    return [[compared(name) for name in key] for key in keys]


def check_unique(
    df: DataFrame,
    keys: Key,
    order: str = ROW_SEQ,
    existing: DataFrame | None = None,
    carry: Sequence[str] = (),
    may_be_hot: bool = True,
) -> DataFrame:
    """The rows whose key is in `existing` or in an earlier row.

    Returns `order` and the `carry` columns, the same of the key's first row in `df` under the
    prefix `first_`, and `is_stored`. A key with a null part repeats nothing. Turn `may_be_hot` off
    if no key has more than a few rows, which spares the search for hot ones.
    """
    names, keyed = alias_key_columns(keys)
    kept = [order, *carry]
    rows = holders = df.select(*kept, *keyed).filter(all_not_null(names))
    if existing is not None:
        holders = rows.unionByName(existing.select(*keyed), allowMissingColumns=True)
    contested = (
        holders.groupBy(*names)
        .agg(
            *(min_by(name, order).alias(f"first_{name}") for name in kept),
            count("*").alias("_holders"),
            bool_or(col(order).isNull()).alias(IS_STORED),
        )
        .filter(col("_holders") > 1)
    )
    join = salted_join if may_be_hot else spread_join
    return (
        join(rows, contested, names, "inner")
        .filter(col(IS_STORED) | (col(order) != col(f"first_{order}")))
        .drop(*names, "_holders")
    )


def check_foreign_keys(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame], order: str = ROW_SEQ
) -> DataFrame:
    """One row of `order`, `column_name` and `value` for each non-null reference without a parent.

    `parents` holds the `distinct_keys` of every table that `table` refers to; it must have some.
    They are never broadcast: ids compress so well that millions pass for a small table, and every
    reference would have its own copy of them built on the driver.
    """
    hot = find_hot_keys(df, [field.name for field in table.foreign_keys])

    def orphans(field: Field) -> DataFrame:
        children = df.select(order, col(field.name).alias("key")).filter(
            col("key").isNotNull()
        )
        known = parents[field.parent].hint("merge")
        lost = spread_join(children, known, ["key"], "left_anti", hot[field.name])
        return lost.select(
            order, lit(field.given_name).alias("column_name"), col("key").alias("value")
        )

    return reduce(DataFrame.unionByName, map(orphans, table.foreign_keys))


def validate_rows(
    df: DataFrame,
    table: Table,
    existing: DataFrame,
    parents: Mapping[str, DataFrame],
    order: str = ROW_SEQ,
    rows: int | None = None,
) -> DataFrame:
    """Types every row and gives it all of its `faults`; the rows without any can be stored.

    `parents` holds the `key` of every table that `table` refers to, and `rows` may bound the rows
    of `df`. Keys are tested last and only among otherwise sound rows, so a bad row never blocks a
    good one. Text in a key is compared trimmed and lower-cased. Only the refusals are joined back,
    and as long as those are few, the other rows are not shuffled.
    """
    rows = df.count() if rows is None else rows
    findings = []
    faults = [nullif(VIOLATIONS, lit(""))]

    def sound_keys(some: DataFrame) -> DataFrame:
        typed = with_violations(with_raw_values(some, table), table.fields)
        return typed.filter(col(VIOLATIONS) == "").select(
            order, *table.key, *table.unique
        )

    if references := {
        field.name: parents[field.parent] for field in table.foreign_keys
    }:
        fields = sorted(table.foreign_keys, key=lambda field: field.given_name)
        lost = (when(col(repaired(f.name)), f"{f.given_name}:orphan") for f in fields)
        orphans, _ = find_orphans(df.select(order, *references), references, rows=rows)
        orphans = orphans.select(order, concat_ws(",", *lost).alias("_orphans"))
        findings.append(materialize(orphans, "orphans"))
        near, others = split_join_candidates(df, findings, order, rows)
        sound = sound_keys(near).join(findings[0], order, "left_anti")
        sound = sound if others is None else sound.unionByName(sound_keys(others))
        faults.append(col("_orphans"))
    else:
        sound = sound_keys(df)
    sound = materialize(sound, "sound")
    findings.append(
        find_sequential_conflicts(sound, existing, unique_keys(table), order, rows)
    )

    judged = sparse_join(df, findings, order, rows)
    judged = with_violations(with_raw_values(judged, table), table.fields)
    found = nullif(concat_ws(",", *faults), lit(""))
    verdict = coalesce(
        found, when(col(CONFLICT_KEY).isNull(), "").otherwise("key:duplicate")
    )
    return judged.withColumn(VIOLATIONS, verdict).drop("_orphans", CONFLICT_KEY)
