"""Prefilter a large table to the rows that may match a small batch, without shuffling the table.

The batch's keys go into a blocked Bloom filter: each key's hash selects one 64-bit word and sets
four of its bits. The nonzero words form a table of at most `WORDS` rows, regardless of key count or
length. That table is broadcast to the large table's scan, and rows that pass are joined exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from wardbook.session import estimate_size_bytes

WORDS = 2**21

# Above this many keys, the false positive rate would exceed 1 in 30.
MAX_BLOOM_KEYS = 8 * WORDS

# Below this many bytes per incoming key, shuffling the table is faster than building the filter.
_LEAST_BYTES_PER_KEY = 64

# Offsets of the four 6-bit indexes within a hash. The lower bits select the word.
_HASH_BIT_OFFSETS = (32, 38, 44, 50)


def should_use_bloom_filter(count: int, stored_keys_df: DataFrame) -> bool:
    """Return whether prefiltering the stored keys by `count` incoming keys is worth the cost."""
    return (
        count <= MAX_BLOOM_KEYS
        and _LEAST_BYTES_PER_KEY * count < estimate_size_bytes(stored_keys_df)
    )


def apply_bloom_filter(
    stored: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[Column | str],
    count: int | None,
) -> DataFrame:
    """Return all rows of `stored` whose key is in `incoming_df`, plus possible false positives.

    `keys` apply to both DataFrames, and `count` is an upper bound on the incoming row count. If it
    is unknown or too large for the filter to be worthwhile, `stored` is returned unfiltered.
    """
    stored_keys_df = stored.select(*keys)
    if count is None or not should_use_bloom_filter(count, stored_keys_df):
        return stored
    key_columns = (col(key) if isinstance(key, str) else key for key in keys)
    digest = xxhash64(
        *(
            column.try_cast(dtype)
            for column, (_, dtype) in zip(key_columns, stored_keys_df.dtypes)
        )
    )
    return stored.join(*_build_bloom_filter(incoming_df, digest, WORDS), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, digest: Column, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible hash matches for the `count` rows of `lookup_df`, and the rest."""
    num_words = min(1 << (count * WORDS // MAX_BLOOM_KEYS).bit_length(), WORDS)
    bloom_filter = _build_bloom_filter(lookup_df, digest, num_words)
    return rows.join(*bloom_filter, "left_semi"), rows.join(*bloom_filter, "left_anti")


def _build_bloom_filter(
    rows: DataFrame, digest: Column, size: int
) -> tuple[DataFrame, Column]:
    """Return the nonzero words out of `size` (a power of two) and the membership join condition."""
    word_index = digest.bitwiseAND(size - 1)
    mask = reduce(
        Column.bitwiseOR, (_bit_mask(digest, offset) for offset in _HASH_BIT_OFFSETS)
    )
    words_df = rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return broadcast(words_df), might_contain


def _bit_mask(digest: Column, place: int) -> Column:
    bit_index = shiftright(digest, place).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
