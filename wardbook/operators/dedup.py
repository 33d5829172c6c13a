"""Deduplication by source order.

Rows are selected with aggregations rather than window functions, so partial aggregation removes
duplicates before the shuffle. Even a key repeated a billion times sends its reducer only one row
per input partition. `order` must name a unique, non-null column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnull, lower, max_by, min_by, when

from wardbook.functions.values import all_not_null, quoted
from wardbook.model import ROW_SEQ
from wardbook.operators.joins import new_rows_only

IS_STORED = "is_stored"

# Key components: column names, or expressions such as a lowercased name.
Key = Sequence[Column | str]


def alias_key_columns(key: Key, prefix: str = "_key") -> tuple[list[str], list[Column]]:
    """Return temporary names for the key columns, and the columns aliased to those names."""
    aliases = [f"{prefix}{i}" for i in range(len(key))]
    key_cols = (F.col(col) if isinstance(col, str) else col for col in key)
    return aliases, [col.alias(alias) for col, alias in zip(key_cols, aliases)]


def _first_value_aggregates(
    df: DataFrame, keys: Sequence[str], order: str
) -> list[Column]:
    """Build aggregates that take non-key columns from the earliest row. Unused ones are pruned."""
    value_cols = [name for name in df.columns if name not in (*keys, order)]
    return [
        F.min(order).alias(order),
        *(min_by(quoted(c), order).alias(c) for c in value_cols),
    ]


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order: str = ROW_SEQ
) -> DataFrame:
    """Keep the earliest row for each key. Null is treated as a regular key value."""
    deduped_df = df.groupBy(*keys).agg(*_first_value_aggregates(df, keys, order))
    return deduped_df.select(*map(quoted, df.columns))


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order: str = ROW_SEQ
) -> DataFrame:
    """Keep the latest row for each key."""
    value_cols = [name for name in df.columns if name not in (*keys, order)]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(order).alias(order),
            *(max_by(quoted(c), order).alias(c) for c in value_cols),
        )
        .select(*map(quoted, df.columns))
    )


def dedup_non_null_keys(
    df: DataFrame, keys: Sequence[str], order: str = ROW_SEQ
) -> DataFrame:
    """Keep the earliest row for each non-null key, and every row whose key contains a null."""
    tagged_df = df.withColumn("_alone", when(~all_not_null(keys), F.col(order)))
    return dedup_keep_first(tagged_df, [*keys, "_alone"], order).drop("_alone")


def dedup_and_flag_existing(
    df: DataFrame,
    existing: DataFrame,
    keys: Key,
    order: str = ROW_SEQ,
    among: Column | bool = True,
) -> DataFrame:
    """Keep the earliest row for each key, and set `is_stored` if the key is in `existing`.

    `keys` apply to both DataFrames. Rows that fail the `among` condition or have a null in their
    key are exempt: they are kept with `is_stored` false and never cause another row to be dropped.
    Deduplication and the existence check share a single shuffle.
    """
    key_names, key_cols = alias_key_columns(keys)
    exempt_row_id = when(all_not_null(keys) & among, None).otherwise(F.col(order))
    incoming_df = df.select("*", *key_cols, exempt_row_id.alias("_alone")).drop(
        IS_STORED
    )
    existing_keys_df = existing.select(*key_cols).filter(all_not_null(key_names))
    combined_df = incoming_df.unionByName(existing_keys_df, allowMissingColumns=True)
    group_cols = [*key_names, "_alone"]
    return (
        combined_df.groupBy(*group_cols)
        .agg(
            *_first_value_aggregates(combined_df, group_cols, order),
            bool_or(isnull(order)).alias(IS_STORED),
        )
        .filter(F.col(order).isNotNull())
        .drop(*group_cols)
    )


def dedup_new_records(
    df: DataFrame,
    existing: DataFrame,
    keys: Key,
    order: str = ROW_SEQ,
    among: Column | bool = True,
) -> DataFrame:
    """Apply `dedup_and_flag_existing` and drop existing keys, as a unique constraint would."""
    deduped_df = dedup_and_flag_existing(df, existing, keys, order, among)
    return deduped_df.filter(~F.col(IS_STORED)).drop(IS_STORED)


def dedup_alternate_keys(
    df: DataFrame,
    existing: DataFrame,
    id_column: str,
    name_column: str,
    order: str = ROW_SEQ,
) -> DataFrame:
    """Keep the rows whose ID and name are both new.

    The steps run in sequence: deduplicate by ID, deduplicate by exact name, drop rows whose ID or
    lowercased name is in `existing`, and deduplicate by lowercased name. The earliest row is kept.
    """
    deduped_df = dedup_keep_first(
        dedup_keep_first(df, [id_column], order), [name_column], order
    )
    deduped_df = new_rows_only(deduped_df, existing, [id_column], may_repeat=False)
    deduped_df = dedup_new_records(deduped_df, existing, [lower(name_column)], order)
    return deduped_df.select(*df.columns)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each `column_name` with its distinct non-null values as strings, in a single scan."""
    return (
        df.select(*(F.col(quoted(name)).cast("string").alias(name) for name in columns))
        .unpivot([], None, "column_name", "value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
