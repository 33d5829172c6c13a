"""Shared streaming utilities: inbox reads, stateful deduplication, job execution and table replay.

An *inbox* is a landing directory with one subdirectory per table, where Parquet files arrive in
ascending `row_seq` order. Duplicates can arrive at any time and events can be months late, so no
watermark is used: late data is never dropped, and the state store holds one small entry per ID.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, lpad, min_by
from pyspark.sql.streaming import DataStreamWriter

from wardbook.model import BATCH_NO, ROW_SEQ, Table
from wardbook.session import run_concurrently, temporary_settings
from wardbook.sources.files import Location
from wardbook.sources.scratch import materialize, scratch_scope
from wardbook.sources.tables import read_feed

# Default number of increments a stored table is split into for replay.
DEFAULT_INCREMENTS = 3

# Use RocksDB because state outgrows the heap. Each micro-batch checkpoints only its state changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Effectively disable `maxFileAge`: by default Spark ignores files over a week older than the
# newest one, and moved files keep their original modification time.
_UNBOUNDED_MAX_AGE = f"{10_000 * 365}d"

_query_start_lock = Lock()


def read_inbox_stream(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Read a table's inbox files as a streaming DataFrame, using its declared schema."""
    table_dir = Location(spark, f"{inbox}/{table.name}")
    table_dir.make_folder()
    schema = f"{ROW_SEQ} bigint, {BATCH_NO} int, {table.given_schema}"
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNBOUNDED_MAX_AGE)
    return reader.parquet(table_dir.text, recursiveFileLookup=True)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the earliest row for each key once, in the micro-batch where the key first appears.

    `dropDuplicates` would keep an arbitrary duplicate within a micro-batch and shuffle all rows of
    a hot key to one task. An update-mode aggregation picks the earliest row and combines duplicates
    before the shuffle. A key is new while all of its rows share the same trigger timestamp, which
    is deterministic across restarts.
    """
    value_columns = [name for name in stream_df.columns if name not in keys]
    return (
        stream_df.withColumn("_trigger", current_timestamp())
        .groupBy(*keys)
        .agg(
            *(min_by(name, ROW_SEQ).alias(name) for name in value_columns),
            (F.min("_trigger") == F.max("_trigger")).alias("_is_new"),
        )
        .filter(col("_is_new"))
        .drop("_is_new")
    )


def foreach_micro_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[int, DataFrame], object],
) -> DataStreamWriter:
    """Return a checkpointed writer that calls `write_batch` with each micro-batch's ID and rows.

    The last micro-batch may be reprocessed after a restart, so `write_batch` must be idempotent
    and commit each batch ID at most once.
    """
    spark = stream_df.sparkSession

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # Materialize the batch so state is updated exactly once, however often the rows are read.
        with scratch_scope(spark):
            write_batch(batch_id, materialize(rows, "increment", reader=spark))

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch)


@dataclass(frozen=True)
class StreamingJob:
    """A configured streaming job, with a callable that reads its persisted result."""

    spark: SparkSession
    inbox: str
    reads: Sequence[Table]
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def run(self, **trigger: str | bool) -> None:
        """Run the job from its checkpoints until the trigger completes or a query fails."""
        with ExitStack() as stack:
            queries = []
            with _use_state_store_conf(self.spark):
                for writer in self.writers:
                    queries.append(writer.trigger(**trigger).start())
                    stack.callback(queries[-1].stop)
            while queries:
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=1)
                ]

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.run(availableNow=True)

    def replay(self, tables: Mapping[str, DataFrame], increments: int) -> DataFrame:
        """Replay stored tables through the inbox in increments and return the final result.

        The job is restarted for each increment, so it never reads a partially delivered one. An
        interrupted replay resumes with the undelivered increments.
        """

        def stage_table(table: Table) -> str:
            staging_dir = f"{self.inbox}/replay/{table.name}"
            if not Location(self.spark, staging_dir).exists():
                _write_ordered_increments(
                    read_feed(tables, table), increments, staging_dir
                )
            return staging_dir

        staging_dirs = run_concurrently(self.spark, stage_table, self.reads)
        pending_increments = {
            staging_dir: Location(self.spark, staging_dir).names()
            for staging_dir in staging_dirs
        }
        for increment in sorted(set().union(*pending_increments.values())) or [None]:
            for table, staging_dir in zip(self.reads, staging_dirs):
                if increment in pending_increments[staging_dir]:
                    increment_dir = Location(self.spark, f"{staging_dir}/{increment}")
                    increment_dir.move_to(f"{self.inbox}/{table.name}/{increment}")
            self.catch_up()
        return self.result()


def _write_ordered_increments(
    rows: DataFrame, increments: int, output_dir: str
) -> None:
    """Write the rows to a new directory, partitioned into `row_seq` ranges of roughly equal size."""
    boundaries = rows.approxQuantile(
        ROW_SEQ, [i / increments for i in range(1, increments)], 0.01
    )
    increment_index = sum(
        ((col(ROW_SEQ) > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    temp_dir = f"{output_dir}-{uuid.uuid4().hex}"
    increments_df = rows.withColumn("increment", lpad(increment_index, 6, "0"))
    increments_df.write.partitionBy("increment").parquet(temp_dir)
    Location(rows.sparkSession, temp_dir).move_to(output_dir)


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults while queries start; each query keeps its own copy of the config."""
    settings = {
        key: spark.conf.get(key, default) for key, default in STATE_STORE_CONF.items()
    }
    with _query_start_lock, temporary_settings(spark, settings):
        yield
