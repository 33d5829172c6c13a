"""Tests for hard-negative mining: brute-force parity, Hilbert ordering and zone map pruning."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_matches_sql, assert_rows
from tests.meters import measure_shuffle_bytes
from wardbook.llm import hard_negatives, queries, queries_sql
from wardbook.llm.hard_negatives import BlockIndex, hilbert_keys, mine_hard_negatives

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_triples(
    rows: list[tuple], anchor_step: int, scale: int = 256
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_step == 0
    ):
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in valid_rows
            if vec_id != anchor_id
        )
        for pos_id, pos_score in [
            (vec_id, -score) for score, vec_id, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (vec_id, -score)
                for score, vec_id, same_label in ranked
                if not same_label
            ]
            hard_negs = [
                (neg_id, score)
                for neg_id, score in negatives
                if 30 * pos_score <= 100 * score <= 90 * pos_score
            ]
            triples += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_id, neg_score) in enumerate(hard_negs[:10], 1)
            ]
    return triples


def test_query_matches_sql(spark, large):
    triples_df = queries.training_triples(spark, large)
    assert_matches_sql(triples_df, queries_sql.TRAINING_TRIPLES, large)


def test_small_blocks_match_brute_force_on_edge_case_rows(frame, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ZONES_PER_TASK", 16)
    rng = np.random.default_rng(1)
    rows = [
        (i, (rng.integers(-4, 5, 3) / 100).tolist(), i % 4) for i in range(-20, 400)
    ]
    rows += [(i, [0.02, 0.03, 0.0], i % 3) for i in range(400, 620)]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [0.02],
        [0.01] * 5,
        [None, 1.0],
        [math.nan],
        [-math.inf],
    ]
    rows += [(1000 + 10 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [
        (None, [0.04] * 3, 1),
        (2000, [0.04] * 3, None),
        (2010, [0.04] * 3, 77),
        *rows[20:24],
    ]
    conflicting_cols = {
        name: lit("mine") for name in ("id", "values", "key", "rank", "is_anchor")
    }
    triples_df = mine_hard_negatives(
        frame(VECTOR_SCHEMA, rows).withColumns(conflicting_cols).repartition(3),
        col("vec_id") % 10 == 0,
        block_rows=8,
        stripe_values=160,
        lane_anchors=30,
    )
    assert_rows(triples_df, reference_triples(rows, 10))


def test_scores_are_exact_beyond_double_precision(frame):
    rows = [(i, [2.0**30 - i, 2.0**30 / (1 + i % 2) + i], i % 2) for i in range(30)]
    triples_df = mine_hard_negatives(
        frame(VECTOR_SCHEMA, rows), col("vec_id") % 10 == 0, scale=1
    )
    assert_rows(triples_df, reference_triples(rows, 10, scale=1))
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(frame(VECTOR_SCHEMA, rows), lit(True))


def test_zone_maps_prune_most_blocks_for_clustered_vectors(frame):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-200, 200, (16, 8))
    points = np.repeat(centroids, 250, axis=0).astype(int) + rng.integers(
        -8, 9, (4000, 8)
    )
    rows = [(i, i % 2, point, i < 5) for i, point in enumerate(points.tolist())]
    schema = "id long, label long, values array<long>, is_anchor boolean"
    index = BlockIndex(frame(schema, rows), block_rows=25)
    candidate_blocks = index.choose(index.anchors(5), same_label=True)
    assert 0 < candidate_blocks.count() < index.blocks.count() / 4


def test_lanes_respect_size_limit_and_search_does_not_shuffle_blocks(
    frame, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "LANE_VALUES", 8 * 64)
    points = np.random.default_rng(3).integers(-100, 100, (20_000, 64))
    results = []
    rows = [(i, i % 2, point, i < 20) for i, point in enumerate(points.tolist())]
    vectors_df = frame(
        "id long, label long, values array<long>, is_anchor boolean", rows
    )
    index = BlockIndex(vectors_df)
    anchors = index.anchors(5)
    assert_rows(anchors.groupBy("lane").count(), [(0, 8), (1, 8), (2, 4)])
    shuffle_bytes = measure_shuffle_bytes(
        vectors_df.sparkSession, lambda: results.append(index.search(anchors, 5, True))
    )
    assert shuffle_bytes < points.size / 5 and results[0].count() == 20 * 5


@pytest.mark.parametrize(("width", "bits"), [(1, 3), (2, 4), (3, 3), (9, 1), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(width, bits):
    cells = np.array(list(product(range(2**bits), repeat=width)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
