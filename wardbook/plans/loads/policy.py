"""Shared types and helpers for defining per-table load policies.

A policy assigns one outcome to every input row:

    inserted    written to the table, possibly after a repair
    dropped     incomplete, or a duplicate within its own batch
    skipped     already in the table
    rejected    violates a table constraint
    aborted     part of a batch that was rejected as a whole

It computes *annotations* on narrow projections (first occurrences, orphaned foreign keys),
joins them to the input rows once, and applies the first matching outcome rule.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wardbook.model import BATCH_NO, ROW_SEQ, Table
from wardbook.operators.clean import drop_missing, coerce_table_columns
from wardbook.operators.constraints import (
    RAW_VALUES,
    VIOLATIONS,
    with_raw_values,
    with_violations,
)
from wardbook.operators.dedup import Key
from wardbook.operators.joins import sparse_join
from wardbook.operators.keys import KeyPool, remap_orphans, repaired
from wardbook.operators.sieve import apply_bloom_filter
from wardbook.sources.lines import Fingerprint
from wardbook.sources.scratch import Deferred

INSERTED = "inserted"
DROPPED = "dropped"
SKIPPED = "skipped"
REJECTED = "rejected"
ABORTED = "aborted"
OUTCOMES = (INSERTED, DROPPED, SKIPPED, REJECTED, ABORTED)

# Maximum pending batches per job and commit, for policies that can process them together.
BATCHES_PER_PASS = 16


def flag_rows(rows: DataFrame, flag_col: str) -> DataFrame:
    """Build an annotation that is true for `rows` and, once joined, null for all other rows."""
    return rows.select(ROW_SEQ, lit(True).alias(flag_col))


class OutcomeRule(NamedTuple):
    """An outcome, with the condition under which it applies and the reason to record."""

    outcome: str
    condition: Column
    reason: Column | str


def dropped_if(condition: Column) -> OutcomeRule:
    violations = col(VIOLATIONS)
    return OutcomeRule(
        DROPPED, condition, when(violations == "", "key:repeated").otherwise(violations)
    )


def skipped_if(condition: Column) -> OutcomeRule:
    return OutcomeRule(SKIPPED, condition, "key:stored")


def rejected_if_duplicate(condition: Column, key: str = "key") -> OutcomeRule:
    return OutcomeRule(REJECTED, condition, f"{key}:duplicate")


def unreplaceable(column: str) -> OutcomeRule:
    """Reject rows whose foreign key was left null because there was no parent key to sample."""
    return OutcomeRule(
        REJECTED, col(repaired(column)) & col(column).isNull(), f"{column}:orphan"
    )


def rejected_if_invalid() -> OutcomeRule:
    return OutcomeRule(REJECTED, col(VIOLATIONS) != "", col(VIOLATIONS))


def verdict(rows: DataFrame, *rules: OutcomeRule) -> DataFrame:
    """Add `outcome` and `reason` from the first matching rule; the default outcome is `inserted`."""
    first, *rest = rules
    outcome = when(first.condition, first.outcome)
    reason = when(first.condition, first.reason)
    for rule in rest:
        outcome = outcome.when(rule.condition, rule.outcome)
        reason = reason.when(rule.condition, rule.reason)
    return rows.withColumns({"outcome": outcome.otherwise(INSERTED), "reason": reason})


def _wrap_replacements(annotation_df: DataFrame, table: Table) -> DataFrame:
    """Wrap table columns in structs to distinguish a null replacement from no replacement."""
    if set(annotation_df.columns).isdisjoint(table.columns):
        return annotation_df
    return annotation_df.select(
        *(
            struct(c).alias(f"_new_{c}") if c in table.columns else c
            for c in annotation_df.columns
        )
    )


def _apply_replacements(rows: DataFrame, table: Table) -> DataFrame:
    """Apply the joined replacement values and fill null repair flags with false."""
    input_columns, updates = set(rows.columns), {}
    for name in table.columns:
        if f"_new_{name}" in input_columns:
            replacement = col(f"_new_{name}")
            updates[name] = when(replacement.isNull(), col(name)).otherwise(
                replacement[name]
            )
        if repaired(name) in input_columns:
            updates[repaired(name)] = coalesce(repaired(name), lit(False))
    return rows.withColumns(updates).drop(*(f"_new_{name}" for name in table.columns))


@dataclass(frozen=True)
class Batch:
    """Input rows and the context a policy needs to evaluate them.

    Attributes:
        size: Upper bound on the row count.
        stored: Contents of the target table before this batch.
        parents: Key pool of each parent table.
        relinks: Returns the annotation that replaces the rows' orphaned foreign keys.
    """

    table: Table
    rows: DataFrame
    size: int
    stored: DataFrame
    parents: Mapping[str, KeyPool]
    relinks: Callable[[], DataFrame]
    seed: int

    def complete(self, *columns: str) -> DataFrame:
        """Select and cast `columns`, dropping rows where any of them is missing or unparseable."""
        typed_df = coerce_table_columns(
            self.rows.select(ROW_SEQ, *columns), self.table, tested=columns
        )
        return drop_missing(typed_df, columns)

    def relinked(self, rows: DataFrame) -> DataFrame:
        """Replace orphaned foreign keys in a subset of the batch's rows."""
        return self.attached(rows, self.relinks())

    def rivals(self, rows: DataFrame, key: Key) -> DataFrame:
        """Bloom-filter existing rows to those matching `rows` on `key`; false positives may remain."""
        return apply_bloom_filter(self.stored, rows, key, self.size)

    def annotated(self, *annotation_dfs: DataFrame) -> DataFrame:
        """Return all input rows, cast to the table schema and joined with the annotations.

        An annotation column named after a table column overrides that value in matching rows. All
        joins are on the unique `row_seq`, so there is no skew and the wide rows are shuffled once.
        """
        return _apply_replacements(
            with_raw_values(self._joined(self.rows, annotation_dfs), self.table),
            self.table,
        )

    def packed(self, rows: DataFrame) -> DataFrame:
        """Null out raw `delivered` values that can be restored by casting the typed value back."""
        raw_fields = []
        for field in self.table.fields:
            raw = col(RAW_VALUES)[field.name]
            round_tripped = col(field.name).cast(field.given_type)
            raw_fields.append(
                when(~raw.eqNullSafe(round_tripped), raw).alias(field.name)
            )
        return rows.withColumn(RAW_VALUES, struct(*raw_fields))

    def with_exceptions(
        self, packed_df: DataFrame, *annotation_dfs: DataFrame
    ) -> DataFrame:
        """Like `attached`, for materialized `packed` rows. Unannotated rows are not shuffled."""
        annotation_dfs = [_wrap_replacements(df, self.table) for df in annotation_dfs]
        raw_fields = (
            coalesce(col(RAW_VALUES)[f.name], col(f.name).cast(f.given_type)).alias(
                f.name
            )
            for f in self.table.fields
        )
        joined_df = sparse_join(packed_df, annotation_dfs, ROW_SEQ, self.size)
        return _apply_replacements(
            joined_df.withColumn(RAW_VALUES, struct(*raw_fields)), self.table
        )

    def attached(self, rows: DataFrame, *annotation_dfs: DataFrame) -> DataFrame:
        """Like `annotated`, for batch rows that need no further casting."""
        return _apply_replacements(self._joined(rows, annotation_dfs), self.table)

    def _joined(
        self, rows: DataFrame, annotation_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        for annotation_df in annotation_dfs:
            rows = rows.join(
                _wrap_replacements(annotation_df, self.table), ROW_SEQ, "left"
            )
        return rows

    def decide(self, rows: DataFrame, *rules: OutcomeRule) -> DataFrame:
        """Validate annotated rows against the table's constraints and assign each an outcome."""
        return verdict(with_violations(rows, self.table.fields), *rules)


class AuditColumn(NamedTuple):
    """An intermediate column `value`, reported as `name` immediately after the column `after`."""

    name: str
    type: str
    value: str
    after: str


@dataclass(frozen=True)
class LoadPolicy:
    """Load configuration for one table.

    Attributes:
        decide: Returns every row of a batch with its values, `outcome` and `reason`.
        redraws: Foreign keys remapped to a random parent if orphaned, or if optional and null.
        clears: Foreign keys set to null if orphaned.
        reports_refused: Whether skipped and rejected rows keep their cleaned values in the outcomes.
        refusals: (violation type, outcome label) pairs for rejected rows, most severe first.
        batches_per_pass: Greater than 1 only if `decide` produces the same outcomes for batches
            processed together as it would sequentially.
    """

    table: Table
    decide: Callable[[Batch], DataFrame]
    redraws: tuple[str, ...] = ()
    clears: tuple[str, ...] = ()
    notes: tuple[AuditColumn, ...] = ()
    reports_refused: bool = False
    refusals: tuple[tuple[str, str], ...] = ()
    batches_per_pass: int = 1

    @property
    def draws_from(self) -> list[str]:
        """The parent tables whose keys may need to be indexed for sampling."""
        return [self.table[column].parent for column in self.redraws]

    @property
    def reported(self) -> list[AuditColumn]:
        """The table columns interleaved with their audit columns."""
        columns = []
        for field in self.table.fields:
            columns.append(AuditColumn(field.name, field.type, field.name, ""))
            columns += [
                audit_col for audit_col in self.notes if audit_col.after == field.name
            ]
        return columns


@dataclass(frozen=True)
class Delivery:
    """The input batches of one run, plus the context that is independent of the target's state."""

    policy: LoadPolicy
    rows: DataFrame
    batches: Mapping[int, Fingerprint]
    parents: Mapping[str, KeyPool]
    relinks: Callable[[], DataFrame]
    seed: int

    @classmethod
    def of(
        cls,
        policy: LoadPolicy,
        rows: DataFrame,
        batches: Mapping[int, Fingerprint],
        parent_pools: Mapping[str, KeyPool],
        seed: int,
    ) -> Delivery:
        """Create a delivery that lazily remaps all batches' orphaned keys into one scratch table.

        Parent tables are therefore read once per run, and each batch joins only its few changed rows.
        """
        fk_fields = [
            policy.table[column] for column in (*policy.redraws, *policy.clears)
        ]
        compute_remaps = partial(
            remap_orphans,
            rows.select(ROW_SEQ, BATCH_NO, *(field.name for field in fk_fields)),
            {field.name: parent_pools[field.parent] for field in fk_fields},
            seed=seed,
            clears=policy.clears,
            nulls_too=[
                name for name in policy.redraws if not policy.table[name].required
            ],
            rows=sum(batch.size for batch in batches.values()),
            only_changed=True,
        )
        return cls(policy, rows, batches, parent_pools, Deferred(compute_remaps), seed)

    def batch(self, batch_numbers: Sequence[int], existing_df: DataFrame) -> Batch:
        """Combine the given batches into one `Batch` to evaluate against `existing_df`."""
        table = self.policy.table
        batch_filter = col(BATCH_NO).isin(*batch_numbers)

        def get_batch_remaps() -> DataFrame:
            return self.relinks().filter(batch_filter).drop(BATCH_NO)

        batch_df = self.rows.filter(batch_filter)
        size = sum(self.batches[n].size for n in batch_numbers)
        return Batch(
            table,
            batch_df,
            size,
            existing_df,
            self.parents,
            get_batch_remaps,
            self.seed,
        )
