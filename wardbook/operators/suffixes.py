"""Make duplicate names unique by appending the smallest available suffix.

The result matches sequential processing, without sending all of a parent's rows through one task.

Rows with the same parent and name `X` form a *name group* (`_parent`, `_family`). They are assigned
the group's slots in source order: slot 0 is `X` and slot k is `X_k`. A slot can also be *claimed*
from outside the group, by an existing name or an incoming row named `X_k`. A claim is *effective*
if the group has not yet assigned that slot. Otherwise it is *preempted* (the `overtaken` column),
and slot 0 of the group `X_k` becomes unavailable. Once the effective claims are known, the n-th row
of a group gets the n-th unclaimed slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from wardbook.functions.values import all_not_null, integer_divide
from wardbook.model import ROW_SEQ
from wardbook.operators import slots
from wardbook.operators.joins import spread_join
from wardbook.operators.ordering import range_partition_id, with_prefix_sums
from wardbook.operators.sieve import apply_bloom_filter
from wardbook.sources.scratch import materialize_with_metrics

_NAME_GROUP_COLUMNS = ["_parent", "_family"]
_SUFFIX_PATTERN = r"_[1-9][0-9]{0,17}\z"


def suffix_duplicates(
    df: DataFrame,
    existing_df: DataFrame,
    parent_column: str,
    name_column: str,
    order: str = ROW_SEQ,
    ranges: Column | None = None,
) -> DataFrame:
    """Append `_1`, `_2`, ... to names used by an existing or earlier row with the same parent.

    If `X` and `X_2` exist, `X, X` become `X_1, X_3`. With no existing names, `X, X, X_1` become
    `X, X_1, X_1_1`. Names are compared exactly. Rows with a null parent or name get a null name.
    `ranges` can supply a `range_partition_id` from a DataFrame that is cheaper to scan than `df`.
    """
    slot, base_name = col("slot"), col("_family")
    entries_df = _entries(df, parent_column, name_column)
    ranges = range_partition_id(df, order) if ranges is None else ranges
    is_contested = (slot > 0) & (col("nth") > 0)
    has_dependency = (slot >= slots.BLOCK) | base_name.rlike(_SUFFIX_PATTERN)
    ranked_df, metrics = materialize_with_metrics(
        with_prefix_sums(
            entries_df, _NAME_GROUP_COLUMNS, order, {"nth": slot == 0}, ranges
        ),
        "names",
        rows=count("*"),
        contested=count_if(is_contested),
        chained=count_if(is_contested & has_dependency),
    )
    stored_df = _entries(
        existing_df.select(parent_column, name_column), parent_column, name_column
    )
    requests_df = ranked_df.filter(slot == 0).drop("slot")
    # Only existing names in the incoming name groups matter, and there are often few of them.
    stored_df = apply_bloom_filter(
        stored_df, requests_df, _NAME_GROUP_COLUMNS, metrics["rows"]
    )
    stored_df = spread_join(
        stored_df,
        requests_df.select(_NAME_GROUP_COLUMNS).distinct(),
        _NAME_GROUP_COLUMNS,
        "left_semi",
    )
    claims_df = (
        ranked_df.filter(slot > 0)
        .select(*_NAME_GROUP_COLUMNS, "slot", "nth")
        .unionByName(
            stored_df.select(*_NAME_GROUP_COLUMNS, "slot", lit(0).alias("nth"))
        )
        .groupBy(*_NAME_GROUP_COLUMNS, "slot")
        .agg(F.min("nth").alias("ahead"))
    )
    effective_claims_df = (
        _find_effective_claims(claims_df, metrics["chained"] > 0)
        if metrics["contested"]
        else claims_df
    )

    has_group_key = all_not_null(_NAME_GROUP_COLUMNS)
    unique_name = when(slot == 0, base_name).otherwise(
        concat(base_name, lit("_"), slot)
    )
    return (
        slots.nth_free_slot(
            requests_df.filter(has_group_key), effective_claims_df, _NAME_GROUP_COLUMNS
        )
        .unionByName(requests_df.filter(~has_group_key), allowMissingColumns=True)
        .withColumn(name_column, unique_name)
        .select(*df.columns)
    )


def _entries(df: DataFrame, parent_column: str, name_column: str) -> DataFrame:
    """Emit each row as slot 0 of its name group and, if named `X_k`, also as slot k of `X`."""
    name = col(name_column)
    suffix = substring_index(name, "_", -1)
    base_name = left(name, length(name) - length(suffix) - 1)
    own_entry = struct(name.alias("_family"), lit(0).cast("bigint").alias("slot"))
    claim = struct(base_name.alias("_family"), suffix.cast("bigint").alias("slot"))
    entries = when(name.rlike(_SUFFIX_PATTERN), array(own_entry, claim)).otherwise(
        array(own_entry)
    )
    return df.select("*", col(parent_column).alias("_parent"), inline(entries))


def _find_effective_claims(claims_df: DataFrame, has_dependencies: bool) -> DataFrame:
    """Return the slots occupied before their group reaches them, using each claim's `ahead` count.

    A block of slots is fully determined by the preceding blocks and, for a group `X_k`, by group
    `X`. If any contested claim has such a dependency, each iteration resolves all blocks from the
    previous results. The dependencies are acyclic, so this converges to a unique fixed point.
    """
    blocks_df = _resolve_claim_blocks(
        claims_df, claims_df.limit(0).drop("ahead"), has_dependencies
    )
    has_changed = bool_or(col("overtaken") != col("assumed"))
    while has_dependencies:
        blocks_df, metrics = materialize_with_metrics(
            blocks_df, "claims", changed=has_changed
        )
        if not metrics["changed"]:
            break
        preempted_df = blocks_df.select(
            *_NAME_GROUP_COLUMNS, explode("overtaken").alias("slot")
        )
        blocks_df = _resolve_claim_blocks(claims_df, preempted_df, has_dependencies)
    base_name = col("_family")
    claimed_slot = col("claimed")
    is_preempted = array_contains("overtaken", claimed_slot)
    return blocks_df.select(
        *_NAME_GROUP_COLUMNS, "overtaken", explode("given").alias("claimed")
    ).select(
        "_parent",
        when(is_preempted, concat(base_name, lit("_"), claimed_slot))
        .otherwise(base_name)
        .alias("_family"),
        when(is_preempted, 0).otherwise(claimed_slot).alias("slot"),
    )


def _resolve_claim_blocks(
    claims_df: DataFrame, assumed_df: DataFrame, has_dependencies: bool
) -> DataFrame:
    """Return each block's input claims (`given`) and preempted claims (`overtaken`).

    Dependencies on other blocks are resolved by treating the claims in `assumed_df` as preempted.
    """
    slot, rows_ahead = col("slot"), col("ahead")
    # A preempted name occupies slot 0 of its own name group, just like an existing name.
    preempted_names_df = assumed_df.select(
        "_parent",
        concat("_family", lit("_"), slot).alias("_family"),
        lit(0).alias("slot"),
        lit(-1).alias("ahead"),
    )
    # `ahead` is >= 0 for a claim, -1 for a preempted name and null for an assumed preemption.
    markers_df = (
        claims_df.unionByName(preempted_names_df)
        .unionByName(assumed_df, allowMissingColumns=True)
        .withColumn("block", integer_divide(slot, slots.BLOCK))
    )
    occupied_before = F.sum("held").over(
        Window.partitionBy(*_NAME_GROUP_COLUMNS).orderBy("block")
    ) - col("held")
    offsets_df = (
        markers_df.groupBy(*_NAME_GROUP_COLUMNS, "block")
        .agg(F.sum(when(rows_ahead.isNull(), -1).otherwise(1)).alias("held"))
        .select(*_NAME_GROUP_COLUMNS, "block", occupied_before.alias("before"))
    )
    claim = when(rows_ahead.isNotNull(), struct(slot, rows_ahead))
    blocks_df = (
        markers_df.unionByName(
            offsets_df if has_dependencies else offsets_df.limit(0),
            allowMissingColumns=True,
        )
        .groupBy(*_NAME_GROUP_COLUMNS, "block")
        .agg(
            sort_array(collect_list(claim)).alias("claims"),
            sort_array(collect_list(when(rows_ahead.isNull(), slot))).alias("assumed"),
            collect_list(when(rows_ahead >= 0, slot)).alias("given"),
            coalesce(F.max("before"), lit(0)).alias("before"),
        )
    )

    def with_surplus(claim: Column, index: Column) -> Column:
        surplus = claim["ahead"] - claim["slot"] + col("before") + index
        return struct(claim["slot"].alias("slot"), surplus.alias("surplus"))

    def append_if_preempted(acc: Column, claim: Column) -> Column:
        """Append the claim's slot if more rows precede it than there are unclaimed slots below."""
        is_preempted = claim["surplus"] > size(acc)
        return when(is_preempted, array_append(acc, claim["slot"])).otherwise(acc)

    empty_array = array().cast("array<bigint>")
    preempted_slots = aggregate(
        transform("claims", with_surplus), empty_array, append_if_preempted
    )
    return blocks_df.select(
        *_NAME_GROUP_COLUMNS, "given", "assumed", preempted_slots.alias("overtaken")
    )
