"""A typed table with an audit trail of the load outcome of every input row.

Each pass does a single write that puts inserted and non-inserted rows in separate partitions and
collects outcome counts as observed metrics. Both partitions and the report are then committed
atomically, so they stay consistent and an interrupted run never exposes a partially loaded batch.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    lit,
    when,
)

from wardbook.model import BATCH_NO, ROW_SEQ
from wardbook.operators.constraints import RAW_VALUES
from wardbook.operators.keys import KeyPool, repaired
from wardbook.plans.loads.policy import (
    ABORTED,
    DROPPED,
    INSERTED,
    OUTCOMES,
    Delivery,
    LoadPolicy,
)
from wardbook.plans.loads.strict import BATCH_ABORTED_REASON
from wardbook.sources.catalog import LOAD
from wardbook.sources.commits import CommitLog
from wardbook.sources.csv import write_csv
from wardbook.sources.frames import create_report_df
from wardbook.sources.lines import Fingerprint
from wardbook.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# Row counts reported for each batch.
_COUNT_COLUMNS = ("rows_read", *OUTCOMES, "repaired")
REPORT_SCHEMA = ", ".join(
    [
        "table_name string",
        f"{LOAD} int",
        f"{BATCH_NO} int",
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
    ]
)


class LoadedTable:
    """The target table of a load policy. All state is persisted under `path`, not in this object."""

    def __init__(self, spark: SparkSession, policy: LoadPolicy, path: str):
        self.spark = spark
        self.policy = policy
        self.table = policy.table
        self._log = CommitLog(spark, path)

    def load(self, delivery: Delivery, batch_numbers: Sequence[int]) -> DataFrame:
        """Load the given batches in order and return their report rows."""
        commits = []
        batches_per_pass = self.policy.batches_per_pass
        for start in range(0, len(batch_numbers), batches_per_pass):
            commits.append(
                self.prepare(delivery, batch_numbers[start : start + batches_per_pass])
            )
            self.commit(commits[-1])
        return self._report(commits)

    def pending(self, batches: Mapping[int, Fingerprint]) -> dict[int, Fingerprint]:
        """Return the batches that are new or whose fingerprint changed since their last load.

        A file that was replaced, appended to, reordered or corrected is reprocessed in full.
        """
        batch_stats = (
            stats for commit in self._log.commits() for stats in commit["report"]
        )
        committed = {
            stats[BATCH_NO]: Fingerprint(*stats["fingerprint"]) for stats in batch_stats
        }
        return {
            n: fingerprint
            for n, fingerprint in batches.items()
            if committed.get(n) != fingerprint
        }

    def prepare(self, delivery: Delivery, batch_numbers: Sequence[int]) -> dict:
        """Apply the policy and stage the rows of one pass. They are not visible until `commit`."""
        count_conditions = {outcome: col("outcome") == outcome for outcome in OUTCOMES}
        count_conditions |= {"rows_read": lit(True), "repaired": col("repairs") != ""}
        observation = Observation()
        metrics = [
            count_if((col(BATCH_NO) == batch_no) & condition).alias(
                f"{name} {batch_no}"
            )
            for batch_no in batch_numbers
            for name, condition in count_conditions.items()
        ]
        with scratch_scope(self.spark):
            outcomes_df = self.policy.decide(delivery.batch(batch_numbers, self.rows()))
            entries_df = self._entries(outcomes_df).observe(observation, *metrics)
            staged = self._log.stage(entries_df, partition_by=["stored"])
        counts = observation.get
        report = [
            {BATCH_NO: n, "fingerprint": delivery.batches[n]}
            | {name: counts[f"{name} {n}"] for name in _COUNT_COLUMNS}
            for n in batch_numbers
        ]
        if any(stats[ABORTED] for stats in report):
            staged["bad_genders"] = f"{self._log.folder(staged)}/bad_genders"
            not_inserted_df = self._refused(
                [f"{self._log.folder(staged)}/stored=false"]
            )
            write_csv(_count_invalid_genders(not_inserted_df), staged["bad_genders"])
        return staged | {"report": report}

    def commit(self, staged: dict) -> None:
        self._log.publish(staged)
        for stats in staged["report"]:
            log.info("loaded %s: %s", self.table.name, stats)
        if csv_path := staged.get("bad_genders"):
            log.warning(
                "a batch of %s is aborted for the genders in %s",
                self.table.name,
                csv_path,
            )

    def rows(self) -> DataFrame:
        """Read the committed rows of the typed table."""
        return self._log.scan(list(self.folders().values()), self.table.schema)

    def key_pool(self) -> KeyPool:
        """Return the table's key pool, which is persisted alongside it and updated once per load."""
        folders, (key,) = self.folders(), self.table.key
        ids_df = self._log.scan(list(folders.values()), f"{LOAD} int, {key} bigint")
        versions = {
            n: folder.removeprefix(self._log.path) for n, folder in folders.items()
        }
        return KeyPool.kept_at(
            f"{self._log.path}/pool", ids_df, key, col(LOAD), versions
        )

    def refused(self) -> DataFrame:
        """Return the raw values of non-inserted rows, with `outcome` and `reason`."""
        return self._refused(list(self.folders(stored=False).values()))

    def bad_genders(self) -> DataFrame:
        """Return each gender value that aborted a batch, with its row count."""
        return _count_invalid_genders(self.refused())

    def outcomes(self, *extra_columns: str) -> DataFrame:
        """Return the outcome and reported values of every row in each batch's latest load.

        `extra_columns` can add `batch_no`, `reason`, `repairs` or, for non-inserted rows, `delivered`.
        """
        folders = [*self.folders().values(), *self.folders(stored=False).values()]
        reported_columns = (column.name for column in self.policy.reported)
        latest_loads = {
            stats[BATCH_NO]: c["number"]
            for c in self._log.commits()
            for stats in c["report"]
        }
        load_by_batch = create_map(
            *map(lit, chain.from_iterable((latest_loads or {0: 0}).items()))
        )
        reason = col("reason")
        labels = (
            when(reason.contains(f":{violation}"), label)
            for violation, label in self.policy.refusals
        )
        return (
            self._log.scan(folders, self._entry_schema())
            .filter(col(LOAD) == load_by_batch[col(BATCH_NO)])
            .select(
                ROW_SEQ,
                coalesce(*labels, "outcome").alias("outcome"),
                *reported_columns,
                *extra_columns,
            )
        )

    def report(self) -> DataFrame:
        """Return row counts for each batch load: read, per outcome, and inserted with repairs."""
        return self._report(self._log.commits())

    def folders(self, stored: bool = True) -> dict[int, str]:
        """Map commit numbers to partition paths of inserted rows (non-inserted if not `stored`)."""

        def has_rows(stats: dict) -> bool:
            return (
                stats[INSERTED] > 0 if stored else stats[INSERTED] < stats["rows_read"]
            )

        return {
            commit["number"]: f"{self._log.folder(commit)}/stored={str(stored).lower()}"
            for commit in self._log.commits()
            if any(map(has_rows, commit["report"]))
        }

    def _refused(self, folders: Sequence[str]) -> DataFrame:
        entries_df = self._log.scan(folders, self._entry_schema())
        return entries_df.select(
            LOAD, ROW_SEQ, BATCH_NO, "outcome", "reason", f"{RAW_VALUES}.*"
        )

    def _report(self, commits: Sequence[dict]) -> DataFrame:
        report_rows = [
            {"table_name": self.table.name, LOAD: commit["number"], **stats}
            for commit in commits
            for stats in commit["report"]
        ]
        return create_report_df(self.spark, report_rows, REPORT_SCHEMA)

    def _entries(self, outcomes_df: DataFrame) -> DataFrame:
        is_inserted = col("outcome") == INSERTED
        is_reported = (
            col("outcome") != DROPPED if self.policy.reports_refused else is_inserted
        )
        flagged_columns = [
            name for name in self.table.columns if repaired(name) in outcomes_df.columns
        ]
        repairs = concat_ws(
            ",", *(when(col(repaired(name)), name) for name in flagged_columns)
        )
        return outcomes_df.select(
            lit(self._log.next_number).alias(LOAD),
            ROW_SEQ,
            BATCH_NO,
            "outcome",
            "reason",
            when(is_inserted, repairs).alias("repairs"),
            *(
                when(is_reported, col(c.value)).alias(c.name)
                for c in self.policy.reported
            ),
            when(~is_inserted, col(RAW_VALUES)).alias(RAW_VALUES),
            is_inserted.alias("stored"),
        )

    def _entry_schema(self) -> str:
        reported_ddl = ", ".join(
            f"{column.name} {column.type}" for column in self.policy.reported
        )
        return (
            f"{LOAD} int, {ROW_SEQ} bigint, {BATCH_NO} int, outcome string, reason string, repairs string,"
            f" {reported_ddl}, {RAW_VALUES} struct<{self.table.given_schema}>"
        )


def _count_invalid_genders(not_inserted_df: DataFrame) -> DataFrame:
    invalid_df = not_inserted_df.filter(
        (col("outcome") == ABORTED) & (col("reason") != BATCH_ABORTED_REASON)
    )
    return invalid_df.groupBy(BATCH_NO, "gender").agg(count("*").alias("row_count"))
