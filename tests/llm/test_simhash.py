"""Tests for SimHash clustering, validated against pure-Python fingerprints and all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_rows
from tests.llm.conftest import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
)
from wardbook.llm import queries
from wardbook.llm.simhash import (
    drop_near_duplicates,
    simhash_groups,
    find_spanning_edges,
)


def fingerprint(text: str | None, width: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_simhash_clusters(fingerprints: dict, distance: int) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    )
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    ("distance", "tile_rows"),
    [(0, 1024), (1, 1024), (3, 1024), (4, 1024), (4, 8), (6, 64)],
)
def test_spanning_edges_connect_all_near_duplicates(frame, distance, tile_rows):
    rng, values = random.Random(distance), {0, -1}
    for _ in range(250):
        value = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
        values |= {
            to_signed_int64(value),
            to_signed_int64(value ^ sum(1 << bit for bit in flipped_bits)),
        }
    shared_low_bits = rng.getrandbits(32)
    values |= {
        to_signed_int64(shared_low_bits | rng.getrandbits(22) << 42) for _ in range(200)
    }

    fingerprints_df = frame("fingerprint bigint", [(value,) for value in values])
    edges = find_spanning_edges(fingerprints_df, distance, tile_rows).collect()
    assert reference_connected_components(values, edges) == reference_simhash_clusters(
        {v: v for v in values}, distance
    )


def test_skewed_buckets_are_tiled_correctly_above_broadcast_limit(frame, monkeypatch):
    rng = random.Random(1)
    values = {rng.getrandbits(18) << 42 for _ in range(300)}
    fingerprints_df = frame("fingerprint bigint", [(value,) for value in values])
    monkeypatch.setattr("wardbook.llm.simhash.MOST_BROADCAST_ANCHORS", 0)
    edges = find_spanning_edges(fingerprints_df, 2, tile_rows=16).collect()
    assert reference_connected_components(values, edges) == reference_simhash_clusters(
        {v: v for v in values}, 2
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(frame):
    fingerprints_df = frame(
        "fingerprint bigint", [(value << 40,) for value in range(1024)]
    )
    assert find_spanning_edges(fingerprints_df, 4).count() < 50 * 1024


def test_simhash_groups_match_brute_force(documents):
    original = generate_text(1, 400).split()
    near_duplicates = [
        " ".join([*original[:i], "changed", *original[i + 3 :]])
        for i in range(0, 400, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[generate_text(2, 9)] * 30,
        "ONE",
        "É",
        "é",
        "a b c",
        generate_text(3, 140_000),
    ]
    actual = collect_by_id(simhash_groups(documents(texts)))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    assert {i: row["fingerprint"] % 2**64 for i, row in actual.items()} == fingerprints
    assert {
        i: row["component_id"] for i, row in actual.items()
    } == reference_simhash_clusters(fingerprints, 4)


def test_near_duplicate_groups_query_matches_brute_force(spark, small):
    docs = collect_by_id(spark.read.parquet(f"{small}/documents.parquet"))
    fingerprints = {doc_id: fingerprint(row["text"]) for doc_id, row in docs.items()}
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in reference_simhash_clusters(fingerprints, 4).items()
    ]
    assert_rows(queries.near_duplicate_groups(spark, small), expected)


def test_drop_near_duplicates_keeps_exactly_one_row_per_group(frame):
    rows = [(7, "a b", "y"), (7, "a b", "x"), (9, "A  b", "z"), (None, "a b", "z")]
    rows += [(7, "other", "z"), (None, "alone", "z"), (4, None, None), (3, " ", None)]
    deduplicated_df = drop_near_duplicates(
        frame("doc_id bigint, text string, variant string", rows)
    )
    assert_rows(
        deduplicated_df,
        [(7, "a b", "x"), (7, "other", "z"), (None, "alone", "z"), (3, " ", None)],
    )


def test_rows_with_same_id_and_text_are_deduplicated_before_shuffle(frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(None, generate_text(1, 80))] * 3000 + [(1, generate_text(2, 80))]
    deduplicated_df = drop_near_duplicates(frame(DOCUMENT_SCHEMA, rows).repartition(3))
    assert (
        "row_number(), 1, Partial"
        in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(
        {text for _, text in rows}
    )
