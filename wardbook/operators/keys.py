"""Parent key pools, and detection and repair of orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lead,
    lit,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wardbook.functions.draws import DEFAULT_SEED, random_int_below
from wardbook.functions.values import quoted
from wardbook.model import ROW_SEQ
from wardbook.operators.joins import KeyCounts, find_hot_keys, lookup_join, piece_count
from wardbook.operators.ordering import partition_offset
from wardbook.operators.sieve import apply_bloom_filter
from wardbook.sources.commits import CommitLog
from wardbook.sources.scratch import Deferred, materialize, materialize_with_metrics

# A DataFrame of `key` and `slot`, and its row count.
KeySlots = tuple[DataFrame, int]


def repaired(column: str) -> str:
    """Return the name of the flag column that marks rows where `column` is replaced."""
    return f"{column}_repaired"


def _select_non_null_keys(
    parent: DataFrame, column: str, *extra_cols: Column
) -> DataFrame:
    keys_df = parent.select(col(quoted(column)).alias("key"), *extra_cols)
    return keys_df.filter(col("key").isNotNull())


def distinct_keys(parent: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column, aliased as `key`."""
    return _select_non_null_keys(parent, column).distinct()


class KeyPool:
    """A table's distinct keys, each indexed by a `slot` from 0 to `size - 1`.

    Sampling a key uniformly takes only a hash and an equi-join, regardless of the number of keys.
    `number` assigns the slots lazily on first use. `source` is the raw key scan, with duplicates.
    """

    def __init__(self, source: DataFrame, number: Callable[[], KeySlots]):
        self.source = source
        self.number = Deferred(number)

    @classmethod
    def of(cls, parent: DataFrame, column: str) -> KeyPool:
        """Create a temporary pool backed by scratch storage."""
        keys_df = _select_non_null_keys(parent, column)
        return cls(keys_df, lambda: _numbered(keys_df.distinct()))

    @classmethod
    def kept_at(
        cls,
        path: str,
        parent: DataFrame,
        column: str,
        part: Column,
        versions: Mapping[int, str] | None = None,
    ) -> KeyPool:
        """Create a persistent pool that is updated incrementally by partition, such as a batch.

        Only keys from new partitions are indexed, and they get the next slots. If a partition has
        changed or been removed, the pool is rebuilt. Pass `versions` to detect this without a scan.
        """
        keys_df = _select_non_null_keys(
            parent, column, coalesce(part, lit(0)).alias("part")
        )
        commit_log = CommitLog(parent.sparkSession, path)
        return cls(
            keys_df.select("key"),
            lambda: _refresh_key_pool(commit_log, keys_df, versions),
        )

    @property
    def slots(self) -> DataFrame:
        return self.number()[0]

    @property
    def size(self) -> int:
        return self.number()[1]

    @property
    def keys(self) -> DataFrame:
        return self.source.distinct()

    def is_empty(self) -> bool:
        return self.size == 0 if self.number.is_done else self.source.isEmpty()

    def near(self, df: DataFrame, slot: Column, rows: int | None) -> KeyPool:
        """Bloom-filter the pool to the slots `df` (`rows` rows) needs, to avoid shuffling the rest."""
        required_slots_df = df.select(slot.alias("slot"))
        return KeyPool(
            self.source,
            lambda: (
                apply_bloom_filter(self.slots, required_slots_df, ["slot"], rows),
                self.size,
            ),
        )

    def with_key(self, df: DataFrame, slot: Column, name: str) -> DataFrame:
        """Add the key at `slot` as column `name`, or null if the slot is null."""
        lookup_df = self.slots.select(
            col("slot").alias("_slot"), col("key").alias(name)
        )
        return lookup_join(df.withColumn("_slot", slot), lookup_df, "_slot").drop(
            "_slot"
        )

    def with_slot(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the slot of the key in `column` as column `name`, or null if the key is unknown."""
        lookup_df = self.slots.select(col("key").alias(column), col("slot").alias(name))
        return lookup_join(df, lookup_df, column)

    def drawn_slot(
        self, name: str, seed: int, order: str, where: Column | bool = True
    ) -> Column:
        """Return the random slot expression used by `draw`."""
        return when(lit(where), random_int_below(max(self.size, 1), seed, name, order))

    def draw(
        self,
        df: DataFrame,
        name: str,
        seed: int,
        order: str = ROW_SEQ,
        where: Column | bool = True,
    ) -> DataFrame:
        """Add a uniformly sampled key to rows matching `where`, or null if the pool is empty."""
        return self.with_key(df, self.drawn_slot(name, seed, order, where), name)


def _numbered(keys: DataFrame) -> KeySlots:
    """Assign slots to distinct keys in hash order, and materialize them in a scratch table.

    The leading hash bits split that order into even partitions without sampling the data, and a
    key's slot does not depend on the number of partitions.
    """
    num_bits = piece_count(keys.sparkSession).bit_length()
    partition_id = shiftright(xxhash64("key"), 64 - num_bits) + (1 << num_bits - 1)
    window = Window.partitionBy("part").orderBy(xxhash64("key"), "key")
    ranked_df = keys.withColumn("part", partition_id.cast("int")).select(
        "*",
        row_number().over(window).alias("place"),
        lead("key").over(window).isNull().alias("last"),
    )
    sizes_agg = collect_list(when(col("last"), array("part", "place")))
    materialized_df, metrics = materialize_with_metrics(
        ranked_df, "keys", sizes=sizes_agg
    )
    partition_sizes = dict(metrics.get("sizes", ()))
    slot = partition_offset(partition_sizes, "part") + col("place") - 1
    return materialized_df.select("key", slot.alias("slot")), sum(
        partition_sizes.values()
    )


def _refresh_key_pool(
    commit_log: CommitLog, keys: DataFrame, versions: Mapping[int, str] | None
) -> KeySlots:
    """Update a persistent pool. Each commit lists all its folders, size and partition versions."""
    if versions is None:
        checksum = F.sum(xxhash64("key").cast("decimal(28,0)")).cast("string")
        versions = dict(keys.groupBy("part").agg(checksum).collect())
    schema = f"key {dict(keys.dtypes)['key']}, slot bigint"
    empty_state = {"folders": [], "size": 0, "parts": []}
    while True:
        state = [empty_state, *commit_log.commits()][-1]
        if not dict(state["parts"]).items() <= versions.items():
            state = empty_state
        slots_df = commit_log.scan(
            [f"{commit_log.path}/{folder}" for folder in state["folders"]], schema
        )
        if not (new_partitions := sorted(versions.keys() - dict(state["parts"]))):
            return slots_df, state["size"]

        new_keys_df = (
            keys.filter(col("part").isin(new_partitions)).select("key").distinct()
        )
        if state["size"]:
            new_keys_df, metrics = materialize_with_metrics(
                new_keys_df, "fresh", rows=count("*")
            )
            new_keys_df = new_keys_df.join(
                apply_bloom_filter(slots_df, new_keys_df, ["key"], metrics["rows"]),
                "key",
                "left_anti",
            )
        new_slots_df, new_count = _numbered(new_keys_df)
        staged = commit_log.stage(
            new_slots_df.withColumn("slot", col("slot") + state["size"])
        )
        new_state = {
            "folders": [*state["folders"], staged["folder"]],
            "size": state["size"] + new_count,
        }
        # Loads of different child tables may commit concurrently; the first writer wins.
        with suppress(FileExistsError):
            commit_log.publish(staged | new_state | {"parts": list(versions.items())})


def find_orphans(
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    nulls_too: Collection[str] = (),
    rows: int | None = None,
) -> tuple[DataFrame, int]:
    """Return the rows with any orphaned foreign key, and the number of orphaned references.

    `df` should be narrow and must have no duplicate rows. `parents` maps each foreign key column to
    a scan of its parent's `key`. A `repaired` flag is added for each foreign key. Null counts as an
    orphan only for the columns in `nulls_too`.

    Foreign keys are counted per value before being matched to parents, so a hot key is a single
    row. If the upper bound `rows` shows that `df` is small, parents are scanned but not shuffled.
    """
    max_references = (df.count() if rows is None else rows) * len(parents)
    join_keys = ["_link", "_key"]
    required_fk_indices = [i for i, name in enumerate(parents) if name in nulls_too]
    child_df = df.select(
        "*", posexplode(array(*map(quoted, parents))).alias(*join_keys)
    )
    child_df = child_df.filter(
        col("_key").isNotNull() | col("_link").isin(required_fk_indices)
    )
    parent_keys = (
        keys_df.select(lit(i), "key").toDF(*join_keys)
        for i, keys_df in enumerate(parents.values())
    )
    parent_keys = apply_bloom_filter(
        reduce(DataFrame.union, parent_keys), child_df, join_keys, max_references
    )
    counts_df = (
        child_df.select(*join_keys, lit(True).alias("is_child"))
        .union(parent_keys.withColumn("is_child", lit(False)))
        .groupBy(*join_keys)
        .agg(count("*").alias("rows"), bool_and("is_child").alias("is_unknown"))
    )
    orphan_keys = KeyCounts(
        counts_df.filter(col("is_unknown")), join_keys, max_references
    )
    flags = (
        bool_or(col("_link") == i).alias(repaired(c)) for i, c in enumerate(parents)
    )
    orphans_df = orphan_keys.join(child_df, "left_semi")
    if required_fk_indices:
        orphans_df = orphans_df.union(child_df.filter(col("_key").isNull()))
    return orphans_df.groupBy(*map(quoted, df.columns)).agg(*flags), orphan_keys.rows


def remap_orphans(
    df: DataFrame,
    pools: Mapping[str, KeyPool],
    order: str = ROW_SEQ,
    seed: int = DEFAULT_SEED,
    clears: Collection[str] = (),
    nulls_too: Collection[str] = (),
    rows: int | None = None,
    only_changed: bool = False,
) -> DataFrame:
    """Replace each orphaned foreign key with a key sampled uniformly from its pool.

    This fabricates a relationship, so a `repaired` flag is added for each foreign key. If the pool
    is empty, the foreign key is set to null. If `df` is small, neither parents nor pools are
    shuffled, and if it has no orphans, no pool is indexed.

    Args:
        pools: The parent key pool for each foreign key column.
        clears: Columns whose orphans are set to null instead of being remapped.
        nulls_too: Columns whose nulls are also replaced.
        rows: An upper bound on the row count of `df`, which avoids a count.
        only_changed: Return only the changed rows, materialized. `df` should be narrow.
    """
    parents = {column: pool.source for column, pool in pools.items()}
    narrow_df = df if only_changed else df.select(order, *pools)
    orphans_df, orphan_count = find_orphans(narrow_df, parents, nulls_too, rows)
    updates_df = orphans_df
    for column, pool in pools.items() if orphan_count else ():
        is_orphan = col(repaired(column))
        sampled_col = f"_drawn_{column}"
        if column in clears:
            updates_df = updates_df.withColumn(sampled_col, lit(None))
        else:
            slot = pool.drawn_slot(sampled_col, seed, order, is_orphan)
            updates_df = pool.near(orphans_df, slot, orphan_count).with_key(
                updates_df, slot, sampled_col
            )
        value = when(is_orphan, col(sampled_col)).otherwise(col(column))
        updates_df = updates_df.withColumn(column, value).drop(sampled_col)
    updates_df = materialize(updates_df, "relinks") if orphan_count else updates_df
    if only_changed:
        return updates_df

    updated_row = col("_changed")
    values = {
        c: when(updated_row.isNull(), col(c)).otherwise(updated_row[c]) for c in pools
    }
    flags = {repaired(c): coalesce(updated_row[repaired(c)], lit(False)) for c in pools}
    joined_df = df.join(
        updates_df.select(order, struct("*").alias("_changed")), order, "left"
    )
    return joined_df.withColumns(values | flags).select(
        *map(quoted, df.columns), *flags
    )


def nullify_orphans(
    df: DataFrame, column: str, keys: DataFrame, flag: str = "nullified"
) -> DataFrame:
    """Set a foreign key to null where it is not in the distinct `keys`, and mark it in `flag`.

    Unlike `remap_orphans`, this materializes nothing. The column is sampled for hot keys first, so
    `df` should be cheap to read.
    """
    parent_df = keys.select(col("key").alias(column), lit(True).alias("_known"))
    return (
        lookup_join(df, parent_df, column, hot=find_hot_keys(df, [column])[column])
        .withColumn(flag, col(column).isNotNull() & col("_known").isNull())
        .withColumn(column, when(~col(flag), col(column)))
        .drop("_known")
    )


def reassign_fk(
    df: DataFrame,
    column: str,
    pool: KeyPool,
    order: str = ROW_SEQ,
    seed: int = DEFAULT_SEED,
    only_null: bool = False,
) -> DataFrame:
    """Overwrite a foreign key with a uniformly sampled key, in all rows or only where it is null.

    If the pool is empty, the values are left unchanged.
    """
    sampled_col = f"_assigned_{column}"
    assigned_df = pool.draw(
        df, sampled_col, seed, order, col(column).isNull() if only_null else True
    )
    return assigned_df.withColumn(column, coalesce(sampled_col, column)).drop(
        sampled_col
    )
