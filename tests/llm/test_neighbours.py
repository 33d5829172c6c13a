"""Tests for nearest-neighbour search, validated against brute force."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from tests.compare import assert_rows, records
from tests.meters import measure_shuffle_bytes
from wardbook.llm import neighbours, queries
from wardbook.llm.neighbours import ProjectionForest, VectorIndex

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(
    result_df, vectors: np.ndarray, query_step: int, k: int
) -> float:
    """Validate ranks, ordering and scores, and return the mean recall@k."""
    rows_by_query, recalls = defaultdict(list), []
    for row in sorted(records(result_df), key=lambda row: row["rank"]):
        rows_by_query[row["query_id"]].append(row)
    assert sorted(rows_by_query) == list(range(0, len(vectors), query_step))
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :k
        ]
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, len(exact_top_k) + 1))
        assert [row["score"] for row in rows] == scores[ids].tolist()
        assert ids == sorted(set(ids) - {query_id}, key=lambda i: (-scores[i], i))
        recalls.append(len(set(ids) & set(exact_top_k)) / len(exact_top_k))
    return float(np.mean(recalls))


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(3000, 16))
    if kind == "clustered":
        return 0.2 * noise + rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    if kind == "uneven norms":
        return noise * rng.lognormal(size=(3000, 1))
    noise[::3] = noise[0]
    return noise


def check_recall(frame, kind, depth) -> None:
    vectors = generate_vectors(kind)
    vectors_df = frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    index = VectorIndex(
        vectors_df, leaf_rows=64, sample_rows=1000, tile_rows=100, bough_depth=depth
    )
    result_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), k=10, tuning_queries=100
    )
    assert validate_and_compute_recall(result_df, vectors, 10, 10) >= 0.9


@pytest.mark.parametrize("kind", ["clustered", "uneven norms", "a third are copies"])
@pytest.mark.parametrize("depth", [3, 7])
def test_recall_is_at_least_90_percent(frame, kind, depth, side_by_side):
    side_by_side(partial(check_recall, frame))


def test_shuffle_size_does_not_grow_with_tree_or_leaf_count(spark, frame, monkeypatch):
    monkeypatch.setattr(neighbours, "_FIRST_WALK", 64)
    vectors = np.random.default_rng(0).normal(size=(8000, 64))
    results = []
    vectors_df = frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    index = VectorIndex(vectors_df, leaf_rows=32, bough_depth=6)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        measure_shuffle_bytes(spark, lambda: results.append(index.search(query_df)))
        < 2 * vectors.nbytes
    )
    assert validate_and_compute_recall(results[0], vectors, 20, 20) >= 0.9


def test_all_leaves_of_a_vector_are_in_the_same_subtree():
    vectors = generate_vectors("a third are copies")
    max_norm = np.linalg.norm(vectors, axis=1).max()
    forest = ProjectionForest(
        vectors, max_norm, trees=4, depth=6, seed=0, bough_depth=3
    )
    subtrees, leaves = forest.locate(forest.leaves_of(vectors))
    assert (subtrees == subtrees[:, :1]).all() and len(np.unique(subtrees)) == 8
    assert (leaves // 8 == np.arange(4)).all() and (leaves % 8 != leaves[:, :1]).any()


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, large):
    rows = records(spark.read.parquet(f"{large}/embeddings.parquet").orderBy("vec_id"))
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, large), vectors, 20, 20
        )
        >= 0.9
    )


def test_probe_order_starts_at_query_leaves_and_covers_all_leaves():
    vectors = generate_vectors("clustered")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = ProjectionForest(vectors, 1.0, trees=3, depth=4, seed=0)
    leaves = forest.leaves_of(vectors)
    probe_order = list(forest.leaves_near(vectors[5]))
    assert probe_order[:3] == leaves[5].tolist() and sorted(probe_order) == list(
        range(48)
    )
    assert set(np.bincount(leaves.ravel())) <= {187, 188}


def test_leaves_stay_small_when_leaf_count_exceeds_sample_size():
    vectors = np.random.default_rng(0).normal(size=(50_000, 32))
    max_norm = np.linalg.norm(vectors, axis=1).max()
    forest = ProjectionForest(vectors[:128], max_norm, trees=2, depth=10, seed=0)
    leaf_sizes = np.bincount(forest.leaves_of(vectors).ravel())
    assert (
        np.count_nonzero(leaf_sizes) > 0.95 * forest.leaf_count
        and leaf_sizes.max() < 500
    )


def test_search_expands_when_leaves_have_too_few_candidates(frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vectors = generate_vectors("clustered")[:600]
    vectors_df = frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    index = VectorIndex(vectors_df, trees=2, leaf_rows=16, sample_rows=64)
    result_df = index.search(vectors_df.filter("vec_id % 10 = 0"), k=25, recall=0)
    assert validate_and_compute_recall(result_df, vectors, 10, 25) > 0.3


def test_handles_invalid_vectors_ties_and_few_candidates(frame):
    rows = [
        (0, [1.0, 2.0]),
        (9, [3.0]),
        (4, [1.0, 1.0]),
        (4, [1.0, 0.0]),
        (5, [-1.0, 0.0, 7.0]),
    ]
    rows += [(None, [1.0]), (1, None), (2, []), (3, [0.0, -0.0]), (6, [1.0, None])]
    rows += [(7, [float("nan"), 1.0]), (8, [float("-inf"), 1.0])]
    vectors_df = frame(VECTOR_SCHEMA, rows)
    result_df = VectorIndex(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (4, 5, 9)")
    )
    assert_rows(result_df, [(0, 1, 4, 3.0), (0, 2, 9, 3.0), (0, 3, 5, -1.0)])


def test_single_vector_has_no_neighbours(frame):
    vectors_df = frame(VECTOR_SCHEMA, [(0, [1.0])])
    assert_rows(VectorIndex(vectors_df).search(vectors_df), [])
