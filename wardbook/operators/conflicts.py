"""Finds the rows that would violate unique constraints if inserted one by one in source order.

A rejected row reserves none of its keys, so one rejection can prevent the next, along a chain of
any length. A single aggregation finds the *contested* key values, those that occur more than once,
and later steps process only their rows. A row's use of such a value is a *claim*.

Each iteration accepts all rows that come first in every one of their claims, and this repeats as
long as it halves the pending rows. The remaining rows form dependency chains, so their connected
components are labelled in a logarithmic number of iterations and each is resolved by an ordered
fold.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    dense_rank,
    explode,
    get,
    inline,
    length,
    lit,
    overlay,
    posexplode,
    repeat,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from wardbook.functions.values import all_not_null
from wardbook.model import ROW_SEQ
from wardbook.operators.components import connected_components
from wardbook.operators.dedup import Key, alias_key_columns
from wardbook.operators.joins import KeyCounts, salted_join
from wardbook.operators.ordering import with_prefix_sums
from wardbook.operators.sieve import apply_bloom_filter
from wardbook.sources.scratch import materialize, materialize_with_metrics

CONFLICT_KEY = "taken_key"

# Maximum number of rows that one task folds. Larger components are processed in several batches.
WALK_ROWS = 2**16


def find_sequential_conflicts(
    df: DataFrame,
    existing: DataFrame,
    keys: Sequence[Key],
    order: str = ROW_SEQ,
    rows: int | None = None,
    takes: Column | bool = True,
    outright: Collection[int] = (),
) -> DataFrame:
    """Returns each rejected row's `order` and the index of its first conflicting key, `taken_key`.

    A key conflicts if its value is in `existing` or in an earlier accepted row. Keys with a null
    part never conflict. `df` is scanned more than once, and the result is materialized.

    Args:
        rows: Upper bound on the row count of `df`, which avoids a count.
        takes: Predicate for rows that reserve their keys when accepted. Others are only checked.
        outright: Indices of the keys that their first row reserves even if it is rejected.
    """
    rows = df.count() if rows is None else rows
    key_values = posexplode(array(*map(_value, keys))).alias("key", "value")
    incoming = df.select(
        col(order).alias("turn"), lit(takes).alias("takes"), key_values
    )
    incoming = incoming.filter(col("value").isNotNull())
    row_order = col("turn")
    existing_values = (
        apply_bloom_filter(existing.filter(all_not_null(key)), df, key, rows).select(
            lit(index).alias("key"), _value(key).alias("value")
        )
        for index, key in enumerate(keys)
    )
    value_stats = (
        incoming.unionByName(
            reduce(DataFrame.union, existing_values), allowMissingColumns=True
        )
        .groupBy("key", "value")
        .agg(
            count(row_order).alias("rows"),
            F.min(row_order).alias("first"),
            bool_or(row_order.isNull()).alias("is_stored"),
            bool_or("takes").alias("any_takes"),
        )
    )
    is_duplicate = col("rows") > 1
    is_contested = is_duplicate | ((col("rows") == 1) & col("is_stored"))
    # If only one incoming row has an existing value, `first` identifies it, so skip the join back.
    value_stats = value_stats.filter(is_contested).withColumn(
        "value", when(is_duplicate, col("value"))
    )
    contested = KeyCounts(value_stats, ["key", "value"], rows * len(keys))
    singletons = contested.incomplete().withColumns(
        {"turn": col("first"), "takes": col("any_takes")}
    )

    if len(keys) == 1 and takes is True:
        outright = [0]
    is_reserved = col("is_stored") | (
        col("key").isin(*outright) & (col("first") < row_order)
    )
    claim = struct("key", "first", is_reserved.alias("is_gone")).alias("claim")
    claims = (
        contested.join(incoming, "inner")
        .unionByName(singletons)
        .select(row_order, "takes", claim)
    )
    if len(outright) == len(keys) or not contested.rows:
        rejected = _first_conflicting_key(
            claims.filter(col("claim.is_gone")), len(keys)
        )
    elif contested.rows <= WALK_ROWS:
        rejected = _walk(claims.withColumn("component", lit(0)))
    else:
        rejected = _settle(materialize(claims, "claims"), len(keys))
    rejected = rejected.filter(col(CONFLICT_KEY).isNotNull()).select(
        row_order.alias(order), CONFLICT_KEY
    )
    return materialize(rejected, "refused") if contested.rows else rejected


def _value(key: Key) -> Column:
    """Encodes a key as one string, or null if any part is null. Length prefixes delimit parts."""
    *leading, last = (part.cast("string") for part in alias_key_columns(key)[1])
    return concat(*(concat(length(part), lit(":"), part) for part in leading), last)


def _group_claims_by_row(claims: DataFrame, *within: str) -> DataFrame:
    sorted_claims = sort_array(collect_list("claim"))
    return claims.groupBy(*within, "turn", "takes").agg(sorted_claims.alias("claims"))


def _first_conflicting_key(conflicts: DataFrame, keys: int) -> DataFrame:
    conflicts = conflicts.select("turn", col("claim.key").alias(CONFLICT_KEY))
    return (
        conflicts
        if keys == 1
        else conflicts.groupBy("turn").agg(F.min(CONFLICT_KEY).alias(CONFLICT_KEY))
    )


def _settle(claims: DataFrame, keys: int) -> DataFrame:
    """Iteratively finds the accepted rows, then each rejected row's first conflicting key."""
    candidates = _group_claims_by_row(claims).filter(
        col("takes") & ~array_contains("claims.is_gone", True)
    )
    # Deduplicate rows with identical claims, since only the first can be accepted.
    pending, num_pending = _materialize_pending(
        candidates.groupBy("claims").agg(F.min("turn").alias("turn"))
    )
    accepted_dfs = [pending.limit(0)]
    while num_pending:
        if "component" in pending.columns:
            ranked = with_prefix_sums(pending, ["component"], "turn", {"nth": lit(1)})
            batch = ranked.filter(col("nth") < WALK_ROWS).withColumn("takes", lit(True))
            winners = _walk(batch.withColumn("claim", explode("claims")))
            winners = winners.filter(col(CONFLICT_KEY).isNull())
        else:
            winners = _find_winning_rows(pending)
        accepted_dfs.append(
            materialize(pending.join(winners, "turn", "left_semi"), "admitted")
        )
        reserved = _explode_claims(accepted_dfs[-1]).drop("turn")
        resolved = salted_join(
            _explode_claims(pending),
            reserved,
            ["claim"],
            "left_semi",
            num_pending * keys,
        )
        prev_num_pending, (pending, num_pending) = num_pending, _materialize_pending(
            pending.join(resolved, "turn", "left_anti")
        )
        if num_pending and "component" not in pending.columns:
            if num_pending <= WALK_ROWS:
                pending = pending.withColumn("component", lit(0))
            elif 2 * num_pending > prev_num_pending:
                pending = _with_components(pending)
    accepted_claims = reduce(DataFrame.union, map(_explode_claims, accepted_dfs)).toDF(
        "holder", "claim"
    )
    is_reserved = col("claim.is_gone")
    matched = salted_join(
        claims.filter(~is_reserved), accepted_claims, ["claim"], "inner"
    )
    conflicts = matched.filter(col("holder") < col("turn")).drop("holder")
    return _first_conflicting_key(
        claims.filter(is_reserved).unionByName(conflicts), keys
    )


def _materialize_pending(waiting: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        waiting, "waiting", size=count("*")
    )
    return materialized, metrics["size"]


def _explode_claims(rows: DataFrame) -> DataFrame:
    return rows.select("turn", explode("claims").alias("claim"))


def _find_winning_rows(waiting: DataFrame) -> DataFrame:
    """Returns the rows that come first in every one of their claims."""
    candidate = struct("turn", size("claims").alias("needs")).alias("bid")
    return (
        waiting.select(candidate, explode("claims").alias("claim"))
        .groupBy("claim")
        .agg(F.min("bid").alias("bid"))
        .groupBy("bid.turn", "bid.needs")
        .count()
        .filter(col("count") == col("needs"))
    )


def _with_components(waiting: DataFrame) -> DataFrame:
    """Adds a `component` label, connecting rows that share a claim via the value's first row."""
    edges = waiting.select("turn", explode("claims.first").alias("first"))
    labels = connected_components(edges, "turn", "first").select("node", "component")
    labelled = waiting.join(labels.toDF("turn", "component"), "turn", "left")
    return materialize(
        labelled.withColumn("component", coalesce("component", "turn")), "chains"
    )


def _walk(claims: DataFrame) -> DataFrame:
    """Folds over each `component` in order to compute each row's `taken_key` (null if accepted).

    The accumulator holds one flag byte per contested value and a comma-separated string of results.
    """

    def process_row(acc: Column, row: Column) -> Column:
        def is_reserved(claim: Column) -> Column:
            return claim["is_gone"] | (
                substring(acc["taken"], claim["place"], 1) == b"1"
            )

        def reserve(flags: Column, claim: Column) -> Column:
            return overlay(flags, lit(b"1"), claim["place"])

        conflict_key = get(F.filter(row["claims"], is_reserved), 0)["key"]
        updated_flags = aggregate(row["claims"], acc["taken"], reserve)
        flags = when(row["takes"] & conflict_key.isNull(), updated_flags).otherwise(
            acc["taken"]
        )
        results = concat_ws("", acc["verdicts"], conflict_key, lit(","))
        return struct(flags.alias("taken"), results.alias("verdicts"))

    value_window = Window.partitionBy("component").orderBy("claim.key", "claim.first")
    indexed = claims.withColumn("place", dense_rank().over(value_window))
    indexed = indexed.withColumn("claim", col("claim").withField("place", col("place")))
    initial_flags = repeat(lit("0"), F.max(array_max("claims.place"))).cast("binary")
    rows = _group_claims_by_row(indexed, "component")
    components = rows.groupBy("component").agg(
        sort_array(collect_list(struct("turn", "takes", "claims"))).alias("rows"),
        struct(initial_flags.alias("taken"), lit("").alias("verdicts")).alias("start"),
    )
    results = split(aggregate("rows", "start", process_row)["verdicts"], ",")
    result_df = components.select(
        inline(arrays_zip("rows.turn", results.try_cast("array<int>")))
    )
    return result_df.toDF("turn", CONFLICT_KEY).dropna(subset="turn")
