"""Spark utilities shared by the operators: code shipping, Arrow kernels, row keys and salted joins."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.llm.buffers import slice_by_size
from wardbook.session import get_shuffle_partitions, temporary_settings
from wardbook.sources.files import Location
from wardbook.sources.scratch import materialize, new_scratch_path

Batches = Iterator[pa.RecordBatch]

# The columns produced by `row_key_columns`. Sorting by them in this order defines the row order.
ROW_KEY = ("row_id", "variant")

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_MAX_ROW_ID = 2**63 - 1
_shipped_app_ids: set[str] = set()

_active_writers: Counter[SparkSession] = Counter()
_conf_restore_stacks: dict[SparkSession, ExitStack] = {}
_conf_lock = Lock()


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Return a unique temporary column name that will not conflict with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def rename_conflicting_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename columns that conflict with `names`, so new columns can be added without data loss.

    Matching is case-insensitive. The suffix `_in` is appended to a conflicting name until it is
    unique. For example, an input column `score` is returned as `score_in` next to the new `score`.
    """
    reserved = {name.lower() for name in names}
    used_names = reserved | {name.lower() for name in df.columns}
    output_names = []
    for name in df.columns:
        if name.lower() in reserved:
            while name.lower() in used_names:
                name += "_in"
            used_names.add(name.lower())
        output_names.append(name)
    return df if output_names == df.columns else df.toDF(*output_names)


def ship_package(spark: SparkSession) -> None:
    """Ship Wardbook to the executors as a zip so they can import it without installing it."""
    sc = spark.sparkContext
    package_root = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_root.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package_root.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_root.parent).as_posix(), file.read_bytes()
            )
    target = Location(spark, new_scratch_path(spark, "wardbook") + ".zip")
    with closing(target.system.create(target.path, False)) as stream:
        stream.write(zip_buffer.getvalue())
    sc.addPyFile(target.uri())
    _shipped_app_ids.add(sc.applicationId)


def _lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses Python workers across tasks. Without this, their allocators would retain the peak
    memory of the largest kernel through all later stages.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def add_columns(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    batch_size: int = 2**21,
) -> DataFrame:
    """Add the columns of the DDL `schema` using an Arrow UDF, without a shuffle.

    `kernel` receives one Arrow array per input and returns the values of the new columns. Each call
    gets about `batch_size` bytes or list elements of the first input, which bounds memory use. All
    other columns stay in the JVM. Name conflicts are handled by `rename_conflicting_columns`.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_size(_lengths(batch.field(0)), batch_size):
                yield _to_record_batch(
                    kernel(*batch[rows].flatten()), arrow_schema
                ).to_struct_array()
                _release_memory()

    # Mark the UDF nondeterministic, or the optimizer would rerun it for a filter on its result.
    kernel_udf = arrow_udf(run, spark_schema).asNondeterministic()
    result_column = temp_column_name()
    input_struct = struct(*(value.alias(f"input{i}") for i, value in enumerate(inputs)))
    new_columns = {name: col(result_column)[name] for name in spark_schema.names}
    result_df = rename_conflicting_columns(
        df.withColumn(result_column, kernel_udf(input_struct)), new_columns
    )
    return result_df.withColumns(new_columns).drop(result_column)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition through `kernel`, which yields the columns of the DDL `schema`."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        yield from (_to_record_batch(out, arrow_schema) for out in kernel(batches))
        _release_memory()

    return df.mapInArrow(run, schema)


def store(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Materialize `df` in the shared scratch directory and clean up its upstream shuffle files.

    Kernels in the plan receive small Arrow batches. Inside a `scratch_scope`, the table is deleted
    when the scope exits unless `lasting` is set.
    """
    spark = df.sparkSession
    with _materialization_conf(spark):
        if not lasting:
            return materialize(df, name)
        path = new_scratch_path(spark, name)
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _materialization_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup and small Arrow batches.

    The settings are session-wide, so they are reference-counted: the first thread to enter applies
    them and the last to exit restores the previous values.
    """
    with _conf_lock:
        if not _active_writers[spark]:
            _conf_restore_stacks[spark], settings = (
                ExitStack(),
                SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF,
            )
            _conf_restore_stacks[spark].enter_context(
                temporary_settings(spark, settings)
            )
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                _conf_restore_stacks.pop(spark).close()


def hash_to_unit_interval(*values: Column) -> Column:
    """Hash the values to a pseudorandom number in [0, 1) that is stable across runs and retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def row_key_columns(id_column: str, text_column: str) -> list[Column]:
    """Return the `ROW_KEY` columns, which identify a document even with null or duplicate ids.

    Null ids sort last.
    """
    row_id = coalesce(column(id_column).cast("bigint"), lit(_MAX_ROW_ID))
    return [row_id.alias("row_id"), xxhash64(column(text_column)).alias("variant")]


def join_by_row_key(
    docs: DataFrame, results: DataFrame, id_column: str, text_column: str, name: str
) -> DataFrame:
    """Left-join the column `name` from `results`, which must have at most one row per `ROW_KEY`."""
    join_keys = [temp_column_name() for _ in ROW_KEY]
    keyed_results = results.select(*ROW_KEY, name).toDF(*join_keys, name)
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, row_key_columns(id_column, text_column)))
    )
    return keyed_docs.join(keyed_results, join_keys, "left").drop(*join_keys)


def salted_join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    hash_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to a materialized table of their groups, salting hot keys to avoid skew.

    `groups` has one row per `key`, with the group's row count in `size`. Each group is split by a
    hash of `hash_columns` into buckets of at most a quarter of a shuffle partition. Fewer than four
    groups per partition therefore need multiple buckets, and only those keys are broadcast.
    """
    total_rows = groups.agg(F.sum("size")).first()[0] or 0
    rows_per_bucket = total_rows // (4 * get_shuffle_partitions(rows.sparkSession)) + 1
    num_buckets = ceil(col("size") / rows_per_bucket)
    num_buckets_column = temp_column_name()
    salt_column = temp_column_name()
    hot_keys = broadcast(
        groups.where(num_buckets > 1).select(key, num_buckets.alias(num_buckets_column))
    )
    salt = pmod(
        xxhash64(*map(column, hash_columns)), coalesce(num_buckets_column, lit(1))
    )
    left = rows.join(hot_keys, key, "left").withColumn(salt_column, salt)
    right = groups.withColumn(
        salt_column, explode(sequence(lit(0).cast("bigint"), num_buckets - 1))
    )
    return left.join(right, [key, salt_column], how).drop(
        num_buckets_column, salt_column
    )


def tiles_of_row(item: str, rows: Column, columns: Column) -> Column:
    """Return the tile ids of the grid row that `item` hashes to.

    To compare two large sets in tasks of bounded size, one is hash-partitioned across grid rows and
    the other across grid columns. Each pair from the two sets then shares exactly one tile.
    """
    first_tile = pmod(xxhash64(item), rows) * columns
    return sequence(first_tile, first_tile + columns - 1)


def tiles_of_column(item: str, rows: Column, columns: Column) -> Column:
    """Return the tile ids of the grid column that `item` hashes to."""
    return sequence(pmod(xxhash64(item), columns), rows * columns - 1, columns)
