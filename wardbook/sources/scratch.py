"""Scratch storage for intermediate results, under the shared `spark.checkpoint.dir` directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics. Each application uses its own new subdirectory, deleted on exit.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardbook.sources.files import Location

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_app_scratch_dirs: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardbook-"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session's tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _make_unique_path(parent: str, name: str) -> str:
    return f"{parent}/{name}-{uuid.uuid4().hex}"


def _get_app_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _app_scratch_dirs:
        scratch_dir = Location(spark, _make_unique_path(checkpoint_dir, "wardbook"))
        scratch_dir.make_folder()
        scratch_dir.system.deleteOnExit(scratch_dir.path)
        _app_scratch_dirs[checkpoint_dir] = scratch_dir.uri()
    return _app_scratch_dirs[checkpoint_dir]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path, valid until the application exits."""
    return _make_unique_path(_get_app_scratch_dir(spark), name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized inside the block in a new directory, and delete it on exit."""
    scope_dir = Location(spark, new_scratch_path(spark, "scope"))
    token = _current_scope.set(scope_dir.text)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scope_dir.system.delete(scope_dir.path, True)


class Deferred[Result]:
    """A lazy, memoized computation that runs in the scratch scope where it was created."""

    def __init__(self, func: Callable[[], Result]):
        self._work = func
        self._context = copy_context()
        self._working = Lock()
        self.is_done = False

    def __call__(self) -> Result:
        with self._working:
            if not self.is_done:
                self._result, self.is_done = self._context.run(self._work), True
            return self._result


def materialize(
    df: DataFrame, name: str, reader: SparkSession | None = None
) -> DataFrame:
    """Compute `df` once into a scratch table that lasts until the scope or the application ends.

    The table is read back in the `reader` session if given, otherwise in the session of `df`.
    """
    scope_dir = _current_scope.get()
    path = (
        _make_unique_path(scope_dir, name)
        if scope_dir
        else new_scratch_path(df.sparkSession, name)
    )
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and also return the named aggregate metrics, computed in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(metric_name) for metric_name, expr in metrics.items())
    )
    return materialize(observed_df, name), observation.get
