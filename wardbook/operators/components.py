"""Connected components by randomised contraction.

Each iteration maps every node to a representative (`leader`), the lowest-ranked node in its closed
neighbourhood, and relabels the edges accordingly. Components contracted to a single node drop out,
so the graph shrinks each time and a chain of n nodes takes O(log n) iterations. See Boegeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from wardbook.operators.joins import HotKeys, find_hot_keys, lookup_join
from wardbook.sources.scratch import materialize_with_metrics


class _ContractionLevel(NamedTuple):
    """One iteration's `node` to `leader` mapping, and the hot keys in its `leader` column."""

    labels: DataFrame
    giants: HotKeys


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Labels each non-isolated `node` with its `component` (smallest node ID) and its `size`."""
    graph, num_edges = _materialize_edges(edges.select(src_col, dst_col).toDF("a", "b"))
    # Rank by ID first, so any star centred on its smallest node contracts in one iteration.
    levels = [_materialize_labels(_find_representatives(graph, col("other")))]
    while num_edges:
        for endpoint, hot_keys in find_hot_keys(graph, ["a", "b"], num_edges).items():
            graph = _relabel(graph, endpoint, levels[-1].labels, hot_keys)
        graph, num_edges = _materialize_edges(graph)
        if num_edges:
            levels.append(
                _materialize_labels(
                    _find_representatives(graph, xxhash64(lit(len(levels)), "other"))
                )
            )

    resolved = levels.pop()
    for level in reversed(levels):
        resolved = _materialize_labels(
            _relabel(level.labels, "leader", resolved.labels, level.giants)
        )
    aggregates = F.min("node").alias("component"), count("*").alias("size")
    components = resolved.labels.groupBy("leader").agg(*aggregates)
    return lookup_join(resolved.labels, components, "leader", hot=resolved.giants).drop(
        "leader"
    )


def _materialize_labels(labels: DataFrame) -> _ContractionLevel:
    materialized, metrics = materialize_with_metrics(labels, "labels", nodes=count("*"))
    return _ContractionLevel(
        materialized,
        find_hot_keys(materialized, ["leader"], metrics["nodes"])["leader"],
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    materialized, metrics = materialize_with_metrics(
        canonical.distinct(), "edges", edges=count("*")
    )
    return materialized, metrics["edges"]


def _find_representatives(graph: DataFrame, rank: Column) -> DataFrame:
    """Maps each `node` to its `leader`, the lowest-ranked of the node and its neighbours."""
    pairs = stack(lit(4), "a", "b", "b", "a", "a", "a", "b", "b").alias("node", "other")
    return (
        graph.select(pairs).groupBy("node").agg(min_by("other", rank).alias("leader"))
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replaces each node in `column` with its representative, if it has one."""
    joined = lookup_join(df, labels.toDF(column, "_new"), column, hot=hot_keys)
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")
