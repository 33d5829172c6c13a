"""Skew-aware joins between fact tables and the tables they reference.

No broadcast hints are used. Spark broadcasts a side when it is below the session's threshold and
shuffles it otherwise, so nothing here assumes that a table stays small. Hot keys are detected from
a bounded sample, and unmatched rows with a bounded Bloom filter. Both affect only how the work is
distributed, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardbook.functions.values import all_not_null, numeric_array_literal, quoted
from wardbook.model import ROW_SEQ
from wardbook.operators.sieve import MAX_BLOOM_KEYS, split_by_bloom_filter
from wardbook.session import get_shuffle_partitions
from wardbook.sources.scratch import materialize_with_metrics

HotKeys = Mapping[int, int]

MAX_SALT_BUCKETS = 16384

# Below this row count, shuffling is faster than building a Bloom filter.
LEAST_SIEVED_ROWS = 2**18

_MIN_SAMPLE_SIZE = 5000
_SAMPLES_PER_BUCKET = 20


def piece_count(spark: SparkSession) -> int:
    """Return the bucket count: a few per shuffle partition, so hashing fills partitions evenly."""
    return min(4 * get_shuffle_partitions(spark), MAX_SALT_BUCKETS)


def bounded_sample(df: DataFrame, size: int, rows: int | None = None) -> list[Row]:
    """Collect about `size` random rows, or all if there are fewer. Pass `rows` to skip a count."""
    return df.sample(
        size / max(df.count() if rows is None else rows, size), seed=0
    ).collect()


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], rows: int | None = None
) -> dict[str, HotKeys]:
    """For each integer column, map the keys that need salting to their number of salt buckets.

    A key is hot if it has more than `1 / piece_count` of the rows, so the threshold drops as the
    cluster grows. Buckets are assigned in proportion to frequency, and the most frequent keys come
    first. `df` should be cheap to scan: pass the raw table rather than a derived DataFrame.
    """
    num_buckets = piece_count(df.sparkSession)
    sample_size = max(_SAMPLES_PER_BUCKET * num_buckets, _MIN_SAMPLE_SIZE)
    sample = bounded_sample(df.select(*columns), sample_size, rows)
    bucket_size = max(len(sample) / num_buckets, 1)

    def get_salt_counts(column: str) -> HotKeys:
        counts = Counter(row[column] for row in sample if row[column] is not None)
        return {
            key: ceil(n / bucket_size)
            for key, n in counts.most_common()
            if n > bucket_size
        }

    return {column: get_salt_counts(column) for column in columns}


def spread_join(
    fact: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join that stays balanced when `fact` has skewed keys.

    A salt is added to the join keys, derived from `row_seq` if present or else from the whole row.

    - Rows with a null key never match, so they are spread across all partitions.
    - Rows whose first key is in `hot` (see `find_hot_keys`) are split into salt buckets, and only
      their few matching rows in `other` are replicated to each bucket.
    - Any remaining skew is left to adaptive query execution (AQE). AQE cannot split a join that
      reads directly from an aggregation on the same key; the salt forces an exchange on each side.
    """
    keys_not_null = all_not_null(map(quoted, keys))
    row_hash = xxhash64(ROW_SEQ if ROW_SEQ in fact.columns else "*")
    left_salt = when(keys_not_null, 0).otherwise(row_hash)
    right_salt = when(keys_not_null, 0).otherwise(1).cast("bigint")
    if hot:
        key = col(quoted(keys[0]))
        salt_counts = map_from_arrays(
            numeric_array_literal(hot, "bigint"),
            numeric_array_literal(hot.values(), "int"),
        )
        # Map lookups are linear, so rule out the other keys with a hash set lookup first.
        num_buckets = when(key.isin(*hot), salt_counts[key])
        left_salt = coalesce(pmod(row_hash, num_buckets), left_salt)
        all_salts = coalesce(sequence(lit(0), num_buckets - 1), array(right_salt))
        right_salt = explode(all_salts)
    left_df = fact.withColumn("_salt", left_salt)
    right_df = other.withColumn("_salt", right_salt)
    joined_df = left_df.join(right_df, [*keys, "_salt"], how)
    columns = dict.fromkeys([*fact.columns, *joined_df.columns])
    return joined_df.select(*(quoted(name) for name in columns if name != "_salt"))


def _digest(keys: Sequence[str]) -> Column:
    return xxhash64(*(col(quoted(key)).cast("string") for key in keys))


def salted_join(
    fact: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    rows: int | None = None,
) -> DataFrame:
    """Sample `fact` (about `rows` rows) for hot keys of any type, then run a `spread_join`."""
    fact, other = (side.withColumn("_digest", _digest(keys)) for side in (fact, other))
    hot_keys = find_hot_keys(fact, ["_digest"], rows)["_digest"]
    return spread_join(fact, other, ["_digest", *keys], how, hot_keys).drop("_digest")


def split_join_candidates(
    df: DataFrame, right_dfs: Sequence[DataFrame], on: str, rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows that may match `right_dfs` on the integer key `on`, and the rest.

    `rows` is the approximate row count of `df`. Returns `(df, None)` if `df` is too small or
    `right_dfs` are too large for a Bloom filter to pay off. All inputs are scanned more than once,
    so they should be cheap to read.
    """
    if rows < LEAST_SIEVED_ROWS:
        return df, None
    keys_df = reduce(DataFrame.union, (right_df.select(on) for right_df in right_dfs))
    if (key_count := keys_df.count()) > min(rows // 2, MAX_BLOOM_KEYS):
        return df, None
    return split_by_bloom_filter(
        df, keys_df, xxhash64(col(on).try_cast("bigint")), key_count
    )


def sparse_join(
    df: DataFrame, right_dfs: Sequence[DataFrame], on: str, rows: int
) -> DataFrame:
    """Left join each of `right_dfs`, shuffling only the candidates from `split_join_candidates`."""
    joined_df, unmatched_df = split_join_candidates(df, right_dfs, on, rows)
    for right_df in right_dfs:
        joined_df = joined_df.join(right_df, on, "left")
    return (
        joined_df
        if unmatched_df is None
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


class KeyCounts:
    """A materialized subset of a DataFrame's keys, with each key's row count in column `rows`.

    The counts identify hot keys, so joining back to that DataFrame (at most `total` rows) needs no
    sampling. They also show when most of its rows match none of the keys, in which case those rows
    are filtered out before the shuffle. The `rows` attribute is the sum of the counts.
    """

    def __init__(self, counts_df: DataFrame, keys: Sequence[str], total: int):
        bucket_size = total // piece_count(counts_df.sparkSession) + 1
        row_count = col("rows")
        hot_key_entry = when(
            row_count > bucket_size, array("_digest", F.ceil(row_count / bucket_size))
        )
        keys_not_null = all_not_null(map(quoted, keys))
        materialized_df, metrics = materialize_with_metrics(
            counts_df.withColumn("_digest", _digest(keys)),
            "counted",
            rows=F.sum(row_count),
            hot=collect_list(hot_key_entry),
            complete=count_if(keys_not_null),
            matched=F.sum(when(keys_not_null, row_count)),
        )
        self.rows = metrics.get("rows") or 0
        matched_count = metrics.get("matched") or 0
        self._keys = list(keys)
        self._hot = dict(metrics.get("hot", ()))
        self._size = metrics.get("complete") or 0
        self._are_rare = total >= LEAST_SIEVED_ROWS and 0 < matched_count <= total // 2
        self._table = materialized_df.filter(keys_not_null & (matched_count > 0)).drop(
            "rows"
        )
        self._incomplete = materialized_df.filter(
            ~keys_not_null & (matched_count < self.rows)
        )

    def incomplete(self) -> DataFrame:
        """Return the keys that contain a null, which never match in `join`."""
        return self._incomplete.drop("rows", "_digest")

    def join(self, fact: DataFrame, how: str) -> DataFrame:
        """Join `fact` to these keys using `spread_join`."""
        if (
            how in ("inner", "left_semi")
            and self._are_rare
            and self._size <= MAX_BLOOM_KEYS
        ):
            dtypes = dict(self._table.dtypes)
            key_hash = xxhash64(
                *(col(quoted(key)).cast(dtypes[key]) for key in self._keys)
            )
            fact, _ = split_by_bloom_filter(fact, self._table, key_hash, self._size)
        fact = fact.withColumn("_digest", _digest(self._keys))
        join_keys = ["_digest", *self._keys]
        return spread_join(fact, self._table, join_keys, how, self._hot).drop("_digest")


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    columns: Sequence[str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join the columns of `dim`, which must have one row per key. Unmatched rows get nulls."""
    return spread_join(
        fact, dim if columns is None else dim.select(on, *columns), [on], "left", hot
    )


def new_rows_only(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], may_repeat: bool = True
) -> DataFrame:
    """Return the rows whose key is not in `existing`.

    Set `may_repeat=False` to skip hot key detection if the keys in `df` are unique.
    """
    if may_repeat:
        return salted_join(df, existing.select(*keys), keys, "left_anti")
    return df.join(existing.select(*keys), list(keys), "left_anti")


def count_children(
    parent: DataFrame,
    child: DataFrame,
    on: str,
    name: str,
    group: Sequence[str] | None = None,
) -> DataFrame:
    """Count child rows per parent row, or per `group` of parents, dropping parents with none.

    Children are aggregated before the join, so even a heavily skewed key joins as a single row.
    """
    counts_df = parent.join(child.groupBy(on).agg(count("*").alias(name)), on)
    return (
        counts_df
        if group is None
        else counts_df.groupBy(*group).agg(F.sum(name).alias(name))
    )
