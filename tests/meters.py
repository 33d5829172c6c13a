"""Spark shuffle and job-count metrics for performance regression tests."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def get_total_shuffle_bytes(spark: SparkSession) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    bytes_before = get_total_shuffle_bytes(spark)
    action()
    return get_total_shuffle_bytes(spark) - bytes_before


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
