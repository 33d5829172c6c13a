"""Parquet tables with atomic commits.

A plain append can fail and leave partial output. Here each change is written to its own directory
under `data/` and becomes visible only once a numbered commit file under `commits/` references it.
This needs no atomic directory rename, so it also works on object stores. A table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Container, Iterable, Mapping, Sequence
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardbook.operators.dedup import dedup_keep_last
from wardbook.sources.files import Location
from wardbook.sources.frames import create_empty_df

VERSION = "version"


class CommitLog:
    """A log of one table's committed data directories, oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Location(spark, path).uri()
        self._known: list[dict] = []
        self._reading = Lock()

    def commits(self) -> list[dict]:
        """Return all commits, each with its `number`, `folder` and any additional metadata."""
        with self._reading:
            while (marker := self._marker(self.next_number)).exists():
                self._known.append(json.loads(marker.read_text()))
            return list(self._known)

    @property
    def next_number(self) -> int:
        return len(self._known) + 1

    def draft(self) -> dict:
        """Return an unpublished commit with the next number and a unique data directory."""
        return {"number": self.next_number, "folder": f"data/{uuid.uuid4().hex}"}

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> dict:
        """Write `df` to an uncommitted directory and return the commit that would publish it.

        The commit number follows the last read of the log, since the data is based on that state.
        """
        commit = self.draft()
        df.write.partitionBy(*partition_by).parquet(self.folder(commit))
        return commit

    def publish(self, commit: dict) -> None:
        """Make staged rows visible. Raises `FileExistsError` on a conflicting commit."""
        self._marker(commit["number"]).publish_text(json.dumps(commit))

    def folder(self, commit: dict) -> str:
        return f"{self.path}/{commit['folder']}"

    def scan(self, paths: Sequence[str], schema: str) -> DataFrame:
        """Read the given directories as a snapshot that later commits do not affect."""
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _marker(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{number:08d}.json")


class _VersionedTable:
    """A table with idempotent writes: each version is committed at most once."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._log = CommitLog(spark, path)
        self._schema = schema

    def holds(self, version: int) -> bool:
        return any(commit[VERSION] == version for commit in self._log.commits())

    def _scan(self, commits: Iterable[dict]) -> DataFrame:
        return self._log.scan(
            [self._log.folder(commit) for commit in commits], self._schema
        )

    def _scan_version(self, version: int) -> DataFrame:
        return self._scan(
            commit for commit in self._log.commits() if commit[VERSION] == version
        )


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(self, version: int, rows: DataFrame, note: object = None) -> DataFrame:
        """Append `rows` unless `version` is already committed, and return its stored rows."""
        if not self.holds(version):
            self._log.publish(self._log.stage(rows) | {VERSION: version, "note": note})
        return self._scan_version(version)

    def notes(self) -> dict[int, Any]:
        """Return the note committed with each version, oldest first."""
        return {commit[VERSION]: commit.get("note") for commit in self._log.commits()}

    def read(self, versions: Container[int] | None = None) -> DataFrame:
        """Read the given versions, or all versions by default."""
        commits = self._log.commits()
        return self._scan(
            c for c in commits if versions is None or c[VERSION] in versions
        )


class MergeTable(_VersionedTable):
    """A keyed merge-on-read table that supports upserts.

    A merge writes only the changed keys, and a read returns the latest row per key. Compaction
    rewrites the whole table every `compact_every` merges, which bounds how much a read scans.

    Args:
        keys: The key columns, which must not contain nulls.
        combine: For each non-key column, the aggregate that reduces a key's rows to one. It
            must give the same result when applied to already aggregated rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, Column],
        compact_every: int = 16,
    ):
        super().__init__(spark, path, f"{schema}, {VERSION} bigint, _commit int")
        self._keys = list(keys)
        self._folds = [agg_expr.alias(name) for name, agg_expr in combine.items()]
        self._compact_every = compact_every

    def merge(
        self, version: int, changes: DataFrame, within: Column | bool = True
    ) -> None:
        """Upsert `changes` by key, unless `version` is already committed.

        `within` is an optional predicate that all changed keys must satisfy. Files are sorted by
        key, so it enables data skipping when scanning the existing rows.
        """
        if self.holds(version):
            return
        live_commits = self._live_commits()
        commit_no = len(self._log.commits()) + 1
        changed_keys = changes.select(self._keys).distinct()
        matched_df = (
            self._scan(live_commits)
            .filter(lit(within))
            .join(changed_keys, self._keys, "left_semi")
        )
        merged_df = (
            changes.unionByName(
                self._newest(matched_df, live_commits), allowMissingColumns=True
            )
            .groupBy(self._keys)
            .agg(*self._folds)
            .withColumns(
                {VERSION: lit(version).cast("bigint"), "_commit": lit(commit_no)}
            )
        )
        should_compact = len(live_commits) >= self._compact_every
        if should_compact:
            merged_df = dedup_keep_last(
                self._scan(live_commits).unionByName(merged_df), self._keys, "_commit"
            )
        staged_commit = self._log.stage(merged_df.sortWithinPartitions(self._keys))
        self._log.publish(
            staged_commit | {VERSION: version, "compacts": should_compact}
        )

    def read(self) -> DataFrame:
        """Return the current state of the table, with one row per key."""
        live_commits = self._live_commits()
        return self._newest(self._scan(live_commits), live_commits)

    def touched_by(self, version: int) -> DataFrame:
        """Return the rows upserted by `version`, as of that version."""
        return (
            self._scan_version(version)
            .filter(col(VERSION) == version)
            .drop(VERSION, "_commit")
        )

    def history(self) -> DataFrame:
        """Return each key's row as of every `version` that upserted it."""
        commits = self._log.commits()
        df = self._scan(commits).drop("_commit")
        return df.distinct() if any(commit["compacts"] for commit in commits) else df

    def _live_commits(self) -> list[dict]:
        commits = self._log.commits()
        start = max(
            (i for i, commit in enumerate(commits) if commit["compacts"]), default=0
        )
        return commits[start:]

    def _newest(self, rows: DataFrame, commits: Sequence[dict]) -> DataFrame:
        if len(commits) > 1:
            rows = dedup_keep_last(rows, self._keys, "_commit")
        return rows.drop(VERSION, "_commit")
