"""Resolves collisions on two-column keys by assigning random new values to the colliding rows.

Existing pairs are Bloom-filtered by the incoming pairs, and then by each round of candidates. A
small batch (bounded by `rows`) therefore shuffles few existing pairs, even for a hot owner key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    lpad,
    substring,
    when,
)

from wardbook.functions.draws import DEFAULT_SEED
from wardbook.functions.values import (
    PHONE_DIGITS,
    all_not_null,
    is_phone,
    integer_divide,
)
from wardbook.model import ROW_SEQ
from wardbook.operators.joins import new_rows_only
from wardbook.operators.keys import KeyPool
from wardbook.operators.sieve import apply_bloom_filter
from wardbook.operators.slots import DRAWS_PER_PASS, draw_free_slots
from wardbook.sources.scratch import materialize_with_metrics

# Synthetic phone numbers consist of this prefix followed by random digits.
PHONE_PREFIX = "01"


def _flag_pair_collisions(
    df: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    order: str,
    is_eligible: Column,
    rows: int | None,
    yields: Column | bool = False,
) -> tuple[DataFrame, DataFrame, int]:
    """Assigns each new pair to its earliest row, preferring rows that don't match `yields`.

    Returns all rows with `_loses` set on those that need a new pair, the pairs now in use, and the
    number of flagged rows.
    """
    priority_order = when(lit(yields), None).otherwise(col(order))
    winner_order = coalesce(F.min(priority_order), F.min(order)).alias(order)
    incoming_pairs = (
        df.filter(all_not_null(key_cols)).groupBy(*key_cols).agg(winner_order)
    )
    winners = new_rows_only(
        incoming_pairs,
        apply_bloom_filter(existing, df, key_cols, rows),
        key_cols,
        may_repeat=False,
    )
    winners = winners.select(order, lit(True).alias("_keeps"))
    flagged = df.join(winners, order, "left").withColumn(
        "_loses", is_eligible & col("_keeps").isNull()
    )
    flagged, metrics = materialize_with_metrics(
        flagged, "pairs", losers=count_if("_loses")
    )
    used_pairs = (
        flagged.filter(col("_keeps"))
        .select(*key_cols)
        .unionByName(existing.select(*key_cols))
    )
    return flagged, used_pairs, metrics["losers"]


def redraw_pair_collisions(
    df: DataFrame,
    existing: DataFrame,
    left: str,
    right: str,
    pools: Mapping[str, KeyPool],
    order: str = ROW_SEQ,
    seed: int = DEFAULT_SEED,
    yields: Column | bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Makes a link table's key pairs unique, both within `df` and against `existing`.

    A colliding row gets a random `right` key that is unused for its `left` key. If there is none,
    it gets any unused pair. If all pairs are in use, both keys are set to null.

    Args:
        existing: The stored pairs, without duplicates.
        pools: The valid keys for each of the two columns.
        yields: Predicate for low-priority rows, which lose a collision even to a later row.
    """
    key_cols = [left, right]
    slot = col("slot")
    needs_redraw = col("_loses")
    flagged, used_pairs, num_redraws = _flag_pair_collisions(
        df, existing, key_cols, order, all_not_null(key_cols), rows, yields
    )
    if not num_redraws:
        return flagged.select(*df.columns)

    grid = _PairGrid(
        used_pairs, left, right, pools[left], pools[right], num_redraws * DRAWS_PER_PASS
    )
    drawn, num_unassigned = grid.draw_in_line(flagged.filter(needs_redraw), order, seed)
    assigned = drawn.filter(slot.isNotNull())
    if num_unassigned:
        fallback = grid.draw_anywhere(
            drawn.filter(slot.isNull()), assigned.drop(order), order, seed
        )
        assigned = assigned.unionByName(fallback)

    assigned = (
        pools[right]
        .near(assigned, slot, num_redraws)
        .with_key(assigned, slot, "_right")
    )
    replacements = {
        left: when(needs_redraw, col("_left")).otherwise(col(left)),
        right: when(needs_redraw, col("_right")).otherwise(col(right)),
    }
    joined = flagged.join(
        assigned.withColumnRenamed(left, "_left").drop("slot"), order, "left"
    )
    return joined.withColumns(replacements).select(*df.columns)


@dataclass(frozen=True)
class _PairGrid:
    """The grid of all possible pairs, with one row per left key and one `slot` per right key."""

    taken: DataFrame
    left: str
    right: str
    lefts: KeyPool
    rights: KeyPool
    most_candidates: int

    def draw_in_line(
        self, requests: DataFrame, order: str, seed: int
    ) -> tuple[DataFrame, int]:
        """Draws an unused `slot` for each request, keeping its left key."""
        used_slots = self._slots(self.taken, self.rights)
        width = self.rights.size
        return draw_free_slots(
            requests,
            used_slots,
            [self.left],
            order,
            width,
            seed,
            self.right,
            self._slots_among,
        )

    def draw_anywhere(
        self, requests: DataFrame, assigned: DataFrame, order: str, seed: int
    ) -> DataFrame:
        """Draws both a left key and a `slot` by flattening the grid into one group of slots."""
        grid_key = lit(0).alias("_grid")
        slot = col("slot")
        width = self.rights.size
        left_index = integer_divide(slot, width)

        def slots_to_cells(slots: DataFrame, left_pool: KeyPool) -> DataFrame:
            indexed = left_pool.with_slot(
                slots.unionByName(assigned), self.left, "_line"
            )
            return indexed.select(
                grid_key, (col("_line") * width + slot).alias("slot")
            ).dropna()

        def cells_to_slots(cells: DataFrame) -> tuple[DataFrame, KeyPool]:
            left_pool = self.lefts.near(cells, left_index, self.most_candidates)
            keyed = left_pool.with_key(cells.drop("_grid"), left_index, self.left)
            return keyed.withColumn("slot", slot % width), left_pool

        def prefilter_used_cells(candidates: DataFrame) -> DataFrame:
            slots, left_pool = cells_to_slots(candidates)
            return slots_to_cells(self._slots_among(slots), left_pool)

        used_cells = slots_to_cells(self._slots(self.taken, self.rights), self.lefts)
        requests = requests.select(grid_key, order)
        num_cells = self.lefts.size * width
        drawn, _ = draw_free_slots(
            requests,
            used_cells,
            ["_grid"],
            order,
            num_cells,
            seed,
            self.left,
            prefilter_used_cells,
        )
        return cells_to_slots(drawn)[0]

    def _slots(self, pairs: DataFrame, right_pool: KeyPool) -> DataFrame:
        return right_pool.with_slot(pairs, self.right, "slot").drop(self.right).dropna()

    def _slots_among(self, candidates: DataFrame) -> DataFrame:
        right_pool = self.rights.near(candidates, col("slot"), self.most_candidates)
        candidate_pairs = right_pool.with_key(candidates, col("slot"), self.right)
        pairs = apply_bloom_filter(
            self.taken, candidate_pairs, [self.left, self.right], self.most_candidates
        )
        return self._slots(pairs, right_pool)


def fill_unique_phones(
    df: DataFrame,
    existing: DataFrame,
    owner: str,
    column: str,
    order: str = ROW_SEQ,
    seed: int = DEFAULT_SEED,
    rows: int | None = None,
) -> DataFrame:
    """Replaces null phone numbers, and duplicates for the same owner, with synthetic ones.

    The new number is unique for that owner; different owners may share a number. Rows without an
    owner are left unchanged.
    """
    phone = col(column)
    needs_redraw = col("_loses")
    has_owner = col(owner).isNotNull()
    flagged, used, num_redraws = _flag_pair_collisions(
        df, existing, [owner, column], order, has_owner, rows
    )
    if not num_redraws:
        return flagged.select(*df.columns)

    num_digits = PHONE_DIGITS - len(PHONE_PREFIX)
    used = used.filter(phone.startswith(PHONE_PREFIX) & is_phone(phone)).select(
        owner,
        substring(phone, -num_digits, num_digits).try_cast("bigint").alias("slot"),
    )

    def prefilter_used_slots(candidates: DataFrame) -> DataFrame:
        return apply_bloom_filter(
            used, candidates, [owner, "slot"], num_redraws * DRAWS_PER_PASS
        )

    requests = flagged.filter(needs_redraw)
    drawn, _ = draw_free_slots(
        requests,
        used,
        [owner],
        order,
        10**num_digits,
        seed,
        column,
        prefilter_used_slots,
    )
    synthetic_phone = concat(lit(PHONE_PREFIX), lpad("slot", num_digits, "0"))
    return (
        flagged.join(
            drawn.select(order, synthetic_phone.alias("_phone")), order, "left"
        )
        .withColumn(column, when(needs_redraw, col("_phone")).otherwise(phone))
        .select(*df.columns)
    )
