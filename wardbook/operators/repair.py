"""Assign ids to incoming rows and impute invalid values with seeded random ones."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    try_add,
    when,
)

from wardbook.functions.draws import DEFAULT_SEED, random_choice, random_number
from wardbook.model import ROW_SEQ
from wardbook.operators.joins import lookup_join
from wardbook.operators.ordering import number_rows
from wardbook.operators.sieve import apply_bloom_filter
from wardbook.sources.scratch import materialize_with_metrics


def _get_max_value(df: DataFrame, column: str) -> int | None:
    return df.agg(F.max(column)).first()[0]


def _assign_ids_above(
    df: DataFrame, base_id: int, id_column: str, order: str
) -> DataFrame:
    """Assign consecutive ids above `base_id`. Ids that would overflow bigint become null."""
    new_id = try_add(lit(base_id).cast("bigint"), "_rank")
    return number_rows(df, order, "_rank").withColumn(id_column, new_id).drop("_rank")


def assign_sequential_ids(
    df: DataFrame,
    existing_df: DataFrame,
    id_column: str,
    order: str = ROW_SEQ,
    code_column: str | None = None,
) -> DataFrame:
    """Assign consecutive ids to all rows in source order, starting above the maximum existing id.

    If `code_column` is given, append `_` and the new id to it so that it is also unique.
    """
    assigned_df = _assign_ids_above(
        df, _get_max_value(existing_df, id_column) or 0, id_column, order
    )
    if code_column is None:
        return assigned_df
    return assigned_df.withColumn(code_column, concat(code_column, lit("_"), id_column))


def rekey_collisions(
    df: DataFrame,
    existing_df: DataFrame,
    id_column: str,
    order: str = ROW_SEQ,
    flag: str = "rekeyed",
) -> DataFrame:
    """Assign consecutive new ids to rows whose id already exists, and mark them in `flag`.

    New ids start above all existing and incoming ids, so they cannot collide with either.
    """
    max_existing_id = _get_max_value(existing_df, id_column)
    if max_existing_id is None:
        return df.withColumn(flag, lit(False))
    df, input_metrics = materialize_with_metrics(df, "arrivals", rows=count("*"))
    existing_ids_df = apply_bloom_filter(
        existing_df.select(id_column), df, [id_column], input_metrics["rows"]
    )
    existing_ids_df = existing_ids_df.distinct().withColumn(flag, lit(True))
    flagged_df, collision_metrics = materialize_with_metrics(
        lookup_join(df, existing_ids_df, id_column).fillna({flag: False}),
        "collisions",
        highest=F.max(id_column),
        collisions=count_if(flag),
    )
    if not collision_metrics["collisions"]:
        return flagged_df
    base_id = max(max_existing_id, collision_metrics["highest"])
    rekeyed_df = _assign_ids_above(
        flagged_df.filter(col(flag)), base_id, id_column, order
    )
    return flagged_df.filter(~col(flag)).unionByName(rekeyed_df)


def _impute(
    df: DataFrame, column: str, is_valid: Column, replacement: Column, flag: str
) -> DataFrame:
    is_invalid = ~coalesce(is_valid, lit(False))
    value = when(is_invalid, replacement.cast(df.schema[column].dataType)).otherwise(
        col(column)
    )
    return df.withColumns({column: value, flag: is_invalid})


def impute_numeric(
    df: DataFrame,
    column: str,
    low: int | Decimal,
    high: int | Decimal,
    scale: int = 0,
    order: str = ROW_SEQ,
    seed: int = DEFAULT_SEED,
    flag: str = "imputed",
    unless: Column | bool = False,
) -> DataFrame:
    """Replace null and negative numbers with uniform random values, and mark them in `flag`.

    Rows matching the `unless` condition are left unchanged.
    """
    replacement = random_number(low, high, scale, seed, column, order)
    return _impute(df, column, (col(column) >= 0) | unless, replacement, flag)


def impute_category(
    df: DataFrame,
    column: str,
    allowed: Sequence[str],
    order: str = ROW_SEQ,
    seed: int = DEFAULT_SEED,
    flag: str = "imputed",
) -> DataFrame:
    """Replace null and unknown categories with uniform random choices, and mark them in `flag`."""
    replacement = random_choice(allowed, seed, column, order)
    return _impute(df, column, col(column).isin(*allowed), replacement, flag)
