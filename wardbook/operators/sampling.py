"""Top-N selection, previews and seeded sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from wardbook.functions.draws import DEFAULT_SEED, random_choice, random_bits
from wardbook.functions.values import quoted
from wardbook.model import ROW_SEQ
from wardbook.operators.keys import KeyPool


def top_n_rows(
    df: DataFrame, n: int, sort_keys: Sequence[Column], output_column: str = "position"
) -> DataFrame:
    """Return the first `n` rows by ascending `sort_keys`, numbered from 1.

    Each partition keeps its own top `n`, which avoids a global sort.
    """
    aliased_keys = (key.alias(f"_key{i}") for i, key in enumerate(sort_keys))
    sortable_row = struct(*aliased_keys, struct(*map(quoted, df.columns)).alias("row"))
    return (
        df.orderBy(*sort_keys)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("rows"))
        .select(posexplode("rows.row").alias("i", "row"))
        .select((col("i") + 1).alias(output_column), "row.*")
    )


def preview_rows(
    df: DataFrame,
    n: int,
    order: str = ROW_SEQ,
    seed: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `n` rows with a `position`, or sample `n` without replacement if seeded.

    With `by`, return `n` rows per group. Spark limits each partition to `n` rows per group before
    the shuffle.
    """
    sort_keys = (
        [col(order)]
        if seed is None
        else [random_bits(seed, "sample", order), col(order)]
    )
    if not by:
        return top_n_rows(df, n, sort_keys)
    position = row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
    other_columns = [name for name in df.columns if name not in by]
    return df.select(*by, position.alias("position"), *other_columns).filter(
        col("position") <= n
    )


def sample_link_table(
    pool: KeyPool,
    key_column: str,
    labels: Sequence[str],
    label_column: str,
    n: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `n` key-label pairs with replacement, numbered by `draw_no`.

    The result is empty if there are no keys or no labels.
    """
    sample_size = n if pool.size and labels else 0
    draws_df = pool.slots.sparkSession.range(1, sample_size + 1).toDF("draw_no")
    random_label = (
        random_choice(labels, seed, label_column, "draw_no")
        if labels
        else lit(None).cast("string")
    )
    return pool.draw(draws_df, key_column, seed, "draw_no").withColumn(
        label_column, random_label
    )
