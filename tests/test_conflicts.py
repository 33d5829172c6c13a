"""Test conflict detection across multiple unique keys against a sequential reference."""

from __future__ import annotations

from random import Random

import pytest

from tests.compare import assert_rows
from tests.meters import count_spark_jobs
from wardbook.operators import conflicts
from wardbook.operators.conflicts import find_sequential_conflicts

KEY_SCHEMA = "a long, b string, c long"
ROW_SCHEMA = f"row_seq long, takes boolean, {KEY_SCHEMA}"


def reference_rejections(
    rows: list[tuple], existing_rows: list[tuple], always_reserved: tuple = ()
) -> list[tuple]:
    reserved_keys = {key for row in existing_rows for key in enumerate(row)}
    rejections = []
    for row_seq, reserves_keys, *values in sorted(rows):
        row_keys = [key for key in enumerate(values) if key[1] is not None]
        if conflict_indexes := [
            key_index for key_index, _ in filter(reserved_keys.__contains__, row_keys)
        ]:
            rejections.append((row_seq, conflict_indexes[0]))
        reserved_keys.update(
            k
            for k in row_keys
            if k[0] in always_reserved or (reserves_keys and not conflict_indexes)
        )
    return rejections


def assert_rejections_match_reference(
    frame, rows: list[tuple], existing_rows: list[tuple], always_reserved: tuple = ()
) -> None:
    incoming_df = frame(ROW_SCHEMA, rows)
    unique_keys = [["a"], ["b"], ["c"]]
    result_df = find_sequential_conflicts(
        incoming_df,
        frame(KEY_SCHEMA, existing_rows),
        unique_keys,
        takes=incoming_df.takes,
        outright=always_reserved,
    )
    assert_rows(result_df, reference_rejections(rows, existing_rows, always_reserved))


def make_conflict_chain(length: int, start: int = 0) -> list[tuple]:
    """Build a chain of rows in which each row shares one key with the previous row."""
    return [
        (i, True, (i + 1) // 2, str(i // 2), None) for i in range(start, start + length)
    ]


@pytest.mark.parametrize(
    ("walk_rows", "outright"), [(10**6, ()), (10**6, (2,)), (200, (2,))]
)
def test_random_conflicts_with_a_hot_key(frame, monkeypatch, walk_rows, outright):
    monkeypatch.setattr(conflicts, "WALK_ROWS", walk_rows)
    rng = Random(5)

    def generate_keys() -> tuple:
        a = rng.choice([0, rng.randrange(900), rng.randrange(900)])
        return a, str(rng.randrange(900)), rng.choice([None, rng.randrange(3000)])

    rows = [
        (row_seq, rng.random() < 0.9, *generate_keys())
        for row_seq in rng.sample(range(-5000, 5000), 2000)
    ]
    assert_rejections_match_reference(
        frame, rows, [(n, str(n), None) for n in range(1, 20)], outright
    )


def test_job_count_does_not_grow_with_chain_length(spark, frame):
    short_chain_jobs, long_chain_jobs = (
        count_spark_jobs(
            spark,
            lambda n=n: assert_rejections_match_reference(
                frame, make_conflict_chain(n), []
            ),
        )
        for n in (4, 10_000)
    )
    assert long_chain_jobs <= short_chain_jobs <= 10


def test_chains_exceeding_task_limit_are_resolved_per_component_in_multiple_passes(
    frame, monkeypatch
):
    monkeypatch.setattr(conflicts, "WALK_ROWS", 60)
    captured_dfs, original_walk = [], conflicts._walk
    monkeypatch.setattr(
        conflicts,
        "_walk",
        lambda rows: captured_dfs.append(rows) or original_walk(rows),
    )
    rows = [
        row
        for start in range(1000, 41_000, 1000)
        for row in make_conflict_chain(50, start)
    ] + make_conflict_chain(100)
    assert_rejections_match_reference(frame, rows, [(0, None, None)])
    grouped_by_component = (
        df.select("component", "turn").distinct().groupBy("component")
        for df in captured_dfs
    )
    assert (
        len(captured_dfs) == 2
        and max(
            n for grouped in grouped_by_component for _, n in grouped.count().collect()
        )
        == 60
    )
