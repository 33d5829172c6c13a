"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import messy_data
from wardbook.operators import joins
from wardbook.session import build_session, temporary_settings

pytest.register_assert_rewrite("tests.compare", "tests.plain_loads")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.driver.memory": "6g",
        # The tables are tiny, so the JVM's optimising compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, Sequence[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""

    def create_df(ddl: str, rows: Sequence[tuple] = ()) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def as_if_large(
    configure: Callable[[dict], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force the large-table join strategy regardless of table size."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "LEAST_SIEVED_ROWS", 0)


@pytest.fixture(scope="session")
def started() -> dict[str, Future]:
    return {}


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, started: dict
) -> Callable[[Callable], None]:
    """Run `check(**params)` concurrently for all cases of a test and report this case's outcome.

    Jobs on tiny tables spend most of their time in query planning, which uses only one core.
    """

    def run_concurrently(check: Callable) -> None:
        if request.node.nodeid not in started:
            with ThreadPoolExecutor(5) as executor:
                for case in request.session.items:
                    if case.function is request.function:
                        started[case.nodeid] = executor.submit(
                            check, **case.callspec.params
                        )
        started[request.node.nodeid].result()

    return run_concurrently


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return messy_data.write(messy_data.tables(seed=1), tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return messy_data.write({}, tmp_path_factory.mktemp("empty"))
