"""DataFrames of literal rows, built in the JVM so that the optimizer can inspect them."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, matching values to the DDL `schema` by name."""
    parsed = from_json(
        lit(json.dumps({"lines": rows})), f"lines array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed["lines"]))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. The optimizer eliminates joins and unions with it."""
    return create_report_df(spark, [], schema).limit(0)
